import pytest

from tests.llm.corpus import TEXT_SCHEMA, with_conflicting_columns
from tests.support import get_physical_plan
from tillhouse.llm import tables


@pytest.fixture
def docs(table):
    """Return a factory for multi-partition DataFrames with extra columns that collide with operators' column names."""

    def create_docs(rows, schema=TEXT_SCHEMA):
        return with_conflicting_columns(table(rows, schema)).coalesce(3)

    return create_docs


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate table that operators write during the test."""
    plans, original_write = [], tables.written

    def capture_plan_and_write(df, purpose):
        plans.append(get_physical_plan(df))
        return original_write(df, purpose)

    monkeypatch.setattr(tables, "written", capture_plan_and_write)
    return plans


@pytest.fixture
def small_batches(setting):
    """Reduce the Arrow batch size so tasks process only a few rows per batch."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
