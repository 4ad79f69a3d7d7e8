"""Join-based upsert and the key validation it relies on."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.operators.execution import fits_broadcast, materialize


def any_null(columns: list[str]) -> Column:
    """Return true where at least one of ``columns`` is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def find_invalid_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the ``key`` values that are duplicated or contain a null, with their ``row_count``."""
    counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | any_null(key))


@dataclass(frozen=True)
class Upsert:
    """Materialized, size-checked changes to apply to a target. See ``prepare_upsert``.

    ``changes`` has the key and one struct per change set, null where that set lacks the key.
    If ``is_small``, its keys can be broadcast, and ``unchanged`` and ``changed`` shuffle only the
    matched target rows. Otherwise use ``merged``, which shuffles the target once.
    """

    key: list[str]
    changes: DataFrame
    is_small: bool
    keep: Collection[str]

    def touched(self, target: DataFrame) -> DataFrame:
        """Return the rows of ``target`` that will be updated."""
        return target.join(self._changed_keys, self.key, "left_semi")

    def unchanged(self, target: DataFrame) -> DataFrame:
        """Return the rows of ``target`` with no matching change."""
        return target.join(self._changed_keys, self.key, "left_anti")

    def changed(self, target: DataFrame) -> DataFrame:
        """Return the updated and inserted rows. Their union with ``unchanged`` is the new target."""
        existing = self.touched(target).withColumn("_stored", F.lit(True))
        joined = self.changes.join(existing, self.key, "left")
        return joined.selectExpr(*self._new_values(target.columns))

    def merged(self, target: DataFrame, num_buckets: int = 0) -> DataFrame:
        """Return the full upserted target.

        A target bucketed by the key into ``num_buckets`` buckets is not shuffled.
        """
        changes = (
            self.changes.repartition(num_buckets, *self.key)
            if num_buckets
            else self.changes
        )
        joined = target.withColumn("_stored", F.lit(True)).join(
            changes, self.key, "full"
        )
        return joined.selectExpr(*self._new_values(target.columns))

    @property
    def _changed_keys(self) -> DataFrame:
        return self.changes.select(*self.key).hint(
            "broadcast" if self.is_small else "merge"
        )

    def _new_values(self, columns: list[str]) -> list[str]:
        change_schema = self.changes.drop(*self.key).schema
        struct_by_col = {
            name: field.name for field in change_schema for name in field.dataType.names
        }

        def build_merge_expr(name: str) -> str:
            if name not in struct_by_col:
                return name
            keep_existing = (
                "_stored" if name in self.keep else f"{struct_by_col[name]} IS NULL"
            )
            return (
                f"if({keep_existing}, {name}, {struct_by_col[name]}.{name}) AS {name}"
            )

        return [build_merge_expr(name) for name in columns]


def prepare_upsert(
    key: list[str], change_sets: Sequence[DataFrame], keep: Collection[str] = ()
) -> Upsert:
    """Combine ``change_sets``, each with the ``key`` and its own value columns, into an upsert.

    Changes overwrite the values of matched rows, even with nulls, except in the ``keep`` columns.
    Columns absent from every change set are also preserved, and are null in inserted rows. No rows
    are deleted. Keys must be unique and non-null in the target and in each change set, so no join
    can be skewed.
    """
    packed = (
        df.select(*key, F.struct(*df.drop(*key).columns).alias(f"_set{i}"))
        for i, df in enumerate(change_sets)
    )
    combined = materialize(
        reduce(lambda left, right: left.join(right, key, "full"), packed)
    )
    return Upsert(key, combined, fits_broadcast(combined.select(*key)), keep)
