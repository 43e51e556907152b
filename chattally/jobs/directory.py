"""Load and upsert the member directory table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.members import deduplicate_members
from chattally.operators.reconcile import merge_outcomes
from chattally.schemas import MEMBER_SCHEMA
from chattally.sources.store import Store
from chattally.sources.tables import KeyedTable
from chattally.workspace import materialize


def load_directory(store: Store, members: DataFrame) -> DataFrame:
    """Overwrite the directory with a member export, keeping duplicate ids, and return the table."""
    table = store.table("member_directory", MEMBER_SCHEMA)
    table.overwrite(members)
    return table.read()


def upsert_members(table: KeyedTable, members: DataFrame) -> DataFrame:
    """Upsert a member export and return the table with each row's merge ``outcome``.

    An incoming row replaces every column of the stored row it matches.
    """
    match_outcome = F.when(F.col("stored") == F.col("incoming"), "unchanged").otherwise(
        "updated"
    )
    incoming = deduplicate_members(members)
    outcomes = materialize(
        merge_outcomes(table.read(), incoming, ["member_id"], match_outcome)
    )
    changed = outcomes.filter(F.col("outcome").isin("inserted", "updated"))
    table.upsert(changed.select("member_id", "incoming.*"))
    return table.read().join(
        outcomes.select("member_id", "outcome"), "member_id", "left"
    )
