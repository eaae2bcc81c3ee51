"""Slowly changing dimensions: type 1 (overwrite) and type 2 (versioned).

The operators return the rows to upsert and leave writing them to the caller. Every row has the audit
timestamp ``updated_dt``. Type 2 rows also have ``version_no``, ``is_current`` and a validity period from
``from_dt`` to ``to_dt``, both inclusive and at minute precision.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_ntz_literal, round_to_minute
from playmart.operators.collation import EXACT, collation_key
from playmart.operators.ordering import KeySequence, OrderedGroups
from playmart.operators.relational import any_of, union_all

# Sentinel dates for the start of a first version and the end of a current version.
HISTORY_START = datetime(2000, 1, 1)
HISTORY_END = datetime(2079, 1, 1)


@dataclass(frozen=True)
class DimensionMerge:
    """Merge logic for a single dimension load. Members deleted from the source are left unchanged.

    Attributes:
        member: The natural key column.
        keys: The surrogate key sequence, if the dimension has one. New rows get the next keys in natural key
            order, and existing keys never change.
        run_at: The load timestamp.
        collation: The collation used to detect changes in string columns.
    """

    member: str
    keys: KeySequence | None
    run_at: datetime
    collation: str = EXACT

    def changes(
        self, target: DataFrame, source: DataFrame, tracked_cols: Sequence[str]
    ) -> DataFrame:
        """Return the source rows that are new or differ from the target row in any of ``tracked_cols``.

        The struct ``stored`` holds the target row, or null for a new member. Comparisons are null-safe.
        """
        dtypes = dict(source.dtypes)

        def has_changed(name: str) -> Column:
            collation = self.collation if dtypes[name] == "string" else EXACT
            return ~collation_key(name, collation).eqNullSafe(
                collation_key(f"stored.{name}", collation)
            )

        joined = source.join(
            target.selectExpr(self.member, "struct(*) AS stored"), self.member, "left"
        )
        return joined.where(F.isnull("stored") | any_of(map(has_changed, tracked_cols)))

    def new_rows(self, source: DataFrame) -> DataFrame:
        """Return ``source`` with the audit timestamp and, if the dimension uses them, new surrogate keys."""
        return self._stamped(
            self.keys.issue(source, [self.member]) if self.keys else source
        )

    def overwrite(self, changes: DataFrame) -> DataFrame:
        """Return the type 1 upserts: inserts for new members and updates for changed ones."""
        existing_key = [f"stored.{self.keys.name}"] if self.keys else []
        updates = self._stamped(
            changes.where("stored IS NOT NULL")
            .select("*", *existing_key)
            .drop("stored")
        )
        return union_all(
            [updates, self.new_rows(changes.where("stored IS NULL").drop("stored"))]
        )

    def first_versions(self, source: DataFrame) -> DataFrame:
        """Return version 1 of every member, valid from ``HISTORY_START`` to ``HISTORY_END``."""
        return _open_versions(
            self.new_rows(source).withColumns(
                {"version_no": F.lit(1), "from_dt": self._minute}
            )
        )

    def add_versions(self, changes: DataFrame) -> DataFrame:
        """Return the type 2 upserts: a version for each new or changed member, plus the expired versions.

        A changed member's new version starts at the load time rounded to the minute. The old one expires a
        minute earlier and is otherwise unchanged. Both are in the result, so they are always written together.
        """
        # If the clock was set back, a new version must still not start before its predecessor.
        changes = changes.withColumn(
            "from_dt", F.greatest(self._minute, "stored.from_dt")
        )
        superseded = changes.where("stored IS NOT NULL").selectExpr(
            "stored.*", "from_dt AS next_from_dt"
        )
        expired = superseded.withColumns(
            {"to_dt": _minute_before(F.col("next_from_dt")), "is_current": F.lit(False)}
        )
        new_versions = changes.selectExpr(
            "*", "coalesce(stored.version_no, 0) + 1 AS version_no"
        ).drop("stored")
        return union_all(
            [expired.drop("next_from_dt"), _open_versions(self.new_rows(new_versions))]
        )

    @property
    def _minute(self) -> Column:
        return round_to_minute(timestamp_ntz_literal(self.run_at))

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("updated_dt", timestamp_ntz_literal(self.run_at))


def replay_versions(
    initial: DataFrame,
    change_log: DataFrame,
    natural_key: str,
    tracked_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Rebuild the full version history, as if a type 2 merge had run after every change.

    ``change_log`` has the columns of ``initial`` plus the ``order_by`` columns, the first of which is the
    change timestamp. A member's first state is its ``initial`` row or else its first change. Each later state
    that differs from the previous one in ``tracked_cols`` opens a version. Changes within the same minute
    produce versions that end before they start; they are never valid but remain in the history.
    """
    # The initial rows have nulls in the order_by columns, so they sort first.
    states = union_all([initial, change_log.select(*initial.columns, *order_by)])
    state = F.struct(*tracked_cols)
    effective_at = round_to_minute(F.col(order_by[0]))
    versions = (
        OrderedGroups.of(states, [natural_key], order_by)
        .with_previous("state_before", state)
        .where(~state.eqNullSafe(F.col("state_before")))
        .with_position("version_no")
        .with_following("superseded_at", effective_at)
        .rows()
    )
    return versions.select(
        *initial.columns,
        F.col("version_no").cast("int"),
        _start_of_version(effective_at).alias("from_dt"),
        F.coalesce(
            _minute_before(F.col("superseded_at")), timestamp_ntz_literal(HISTORY_END)
        ).alias("to_dt"),
        F.col("superseded_at").isNull().alias("is_current"),
    )


def _open_versions(versions: DataFrame) -> DataFrame:
    return versions.withColumns(
        {
            "from_dt": _start_of_version(F.col("from_dt")),
            "to_dt": timestamp_ntz_literal(HISTORY_END),
            "is_current": F.lit(True),
        }
    )


def _start_of_version(changed_at: Column) -> Column:
    return F.when(
        F.expr("version_no = 1"), timestamp_ntz_literal(HISTORY_START)
    ).otherwise(changed_at)


def _minute_before(timestamp: Column) -> Column:
    return timestamp - F.expr("INTERVAL 1 MINUTE")
