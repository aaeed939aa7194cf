"""Null imputation, ordinal encoding and scaling. Each is fitted on training data and can be applied to any data."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import quoted
from tallymill.operators.columns import melt
from tallymill.operators.joins import Lookup, lookup_join
from tallymill.operators.ordering import with_rank
from tallymill.operators.profile import compute_column_stats, compute_value_frequencies
from tallymill.sources.files import write_reports
from tallymill.sources.inline import create_inline_dataframe
from tallymill.sources.scratch import durable

_BYTES_PER_CODE = 24
# Code tables up to this size have only a few dozen levels, so they are inlined as array literals to avoid a join.
_INLINE_BYTES = 2048
_RULES_SCHEMA = "name string, is_category boolean, mode_number double, mode_text string, level_count bigint, size bigint"


class ColumnRule(NamedTuple):
    """Fitted encoding parameters for one column. ``size`` is the size of a categorical column's code table in bytes."""

    name: str
    is_category: bool
    mode_number: float | None
    mode_text: str | None
    level_count: int
    size: int

    @classmethod
    def of(cls, stats: Row, is_category: bool) -> "ColumnRule":
        size = stats.text_bytes + _BYTES_PER_CODE * stats.distinct_count
        return cls(
            stats.column_name,
            is_category,
            stats.mode_number,
            stats.mode_text,
            stats.distinct_count,
            size,
        )

    def filled(self) -> Column:
        mode = (
            F.lit(self.mode_text)
            if self.is_category
            else F.lit(self.mode_number).cast("double")
        )
        return F.coalesce(quoted(self.name), mode)

    def coded(self, known_code: Column) -> Column:
        return F.when(
            F.col(quoted(self.name)).isNotNull(),
            F.coalesce(known_code, F.lit(self.level_count)).cast("int"),
        )


@dataclass(frozen=True)
class TableEncoder:
    """Imputes nulls with each column's mode and encodes categories as their 0-based index in sorted order.

    Categories unseen in training share the next unused code. Columns that were all null in training keep their nulls.
    ``codes`` maps each ``column_name`` and ``text`` to its ``code``.
    """

    rules: Sequence[ColumnRule]
    codes: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "TableEncoder":
        frequencies = durable(
            compute_value_frequencies(train_df, [*numeric_cols, *categorical_cols])
        )
        rules = [
            ColumnRule.of(row, row.column_name in categorical_cols)
            for row in compute_column_stats(frequencies).collect()
        ]
        levels = Lookup(
            frequencies.dropna(subset=["text"]).select("column_name", "text"),
            count=sum(rule.level_count for rule in rules if rule.is_category),
            size=sum(rule.size for rule in rules if rule.is_category),
        )
        return cls(sorted(rules), _assign_level_codes(levels))

    def apply(self, df: DataFrame) -> DataFrame:
        categorical_rules = [rule for rule in self.rules if rule.is_category]
        inline_cols = [
            rule.name for rule in categorical_rules if rule.size <= _INLINE_BYTES
        ]
        inline_levels = _collect_sorted_levels(
            self.codes.filter(F.col("column_name").isin(inline_cols))
        )

        encoded_df = df.withColumns(
            {rule.name: rule.filled() for rule in categorical_rules}
        )
        output_exprs = {
            rule.name: rule.filled() for rule in self.rules if not rule.is_category
        }
        for index, rule in enumerate(categorical_rules):
            if rule.name in inline_levels:
                position = F.array_position(
                    F.lit(inline_levels[rule.name]), F.col(quoted(rule.name))
                )
                output_exprs[rule.name] = rule.coded(F.nullif(position, F.lit(0)) - 1)
            else:
                code_col = f"_code{index}"
                codes = (
                    self.codes.filter(F.col("column_name") == rule.name)
                    .select("text", "code")
                    .toDF(rule.name, code_col)
                )
                encoded_df = lookup_join(
                    encoded_df,
                    Lookup(codes, rule.level_count, rule.size),
                    rule.name,
                    "left",
                )
                output_exprs[rule.name] = rule.coded(F.col(code_col))
        return encoded_df.withColumns(output_exprs).select(*map(quoted, df.columns))

    @property
    def unfilled(self) -> list[str]:
        """Columns that were all null in training and may still contain nulls after ``apply``."""
        return [rule.name for rule in self.rules if not rule.level_count]

    def unseen_count(self) -> Column:
        """Count the categorical values per row that were unseen in training. Use on the output of ``apply``."""
        unseen_flags = [
            F.col(quoted(rule.name)).eqNullSafe(rule.level_count)
            for rule in self.rules
            if rule.is_category
        ]
        return sum((is_unseen.cast("int") for is_unseen in unseen_flags), F.lit(0))

    def save(self, path: str) -> None:
        write_reports(
            path,
            rules=create_inline_dataframe(
                self.codes.sparkSession, self.rules, _RULES_SCHEMA
            ),
            codes=self.codes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TableEncoder":
        rules = [
            ColumnRule(*row) for row in spark.read.parquet(f"{path}/rules").collect()
        ]
        return cls(rules, spark.read.parquet(f"{path}/codes"))


def _assign_level_codes(levels: Lookup) -> DataFrame:
    """Assign codes in sorted order. Broadcastable levels are sorted on the driver, as a broadcast collects them too."""
    if not levels.is_small:
        ranked = with_rank(levels.rows, ["text"], ["column_name"])
        return durable(
            ranked.select("column_name", "text", (F.col("rank") - 1).alias("code"))
        )
    levels_by_column = _collect_sorted_levels(levels.rows)
    codes = [
        (name, text, code)
        for name, texts in levels_by_column.items()
        for code, text in enumerate(texts)
    ]
    return create_inline_dataframe(
        levels.rows.sparkSession, codes, "column_name string, text string, code bigint"
    )


def _collect_sorted_levels(levels_df: DataFrame) -> dict[str, list[str]]:
    rows = sorted(levels_df.select("column_name", "text").collect())
    return {
        name: [row.text for row in group]
        for name, group in itertools.groupby(rows, lambda row: row.column_name)
    }


@dataclass(frozen=True)
class Scaler:
    """Scales each column as (value - offset) / divisor.

    Constant columns use a divisor of 1, and columns without training values become null. Values are not clipped.
    """

    scales: Mapping[str, tuple[float | None, float]]

    @classmethod
    def standard(
        cls, train_df: DataFrame, columns: Sequence[str], sample: bool = False
    ) -> "Scaler":
        """Fit a zero-mean, unit-variance scaler, using the population standard deviation unless ``sample`` is set."""
        return cls._fit(
            train_df,
            columns,
            F.avg("value"),
            F.stddev_samp("value") if sample else F.stddev_pop("value"),
        )

    @classmethod
    def min_max(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that maps each column's training range to [0, 1]."""
        return cls._fit(
            train_df, columns, F.min("value"), F.max("value") - F.min("value")
        )

    @classmethod
    def _fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        offset: Column,
        divisor: Column,
    ) -> "Scaler":
        has_variance = F.max("value") > F.min("value")
        agg_exprs = F.when(has_variance, offset).otherwise(F.min("value")), F.when(
            has_variance, divisor
        ).otherwise(1.0)
        fitted = (
            melt(train_df, columns, "double")
            .groupBy("position")
            .agg(*agg_exprs)
            .collect()
        )
        return cls(
            dict.fromkeys(columns, (None, 1.0))
            | {columns[index]: tuple(scale) for index, *scale in fitted}
        )

    def scaled(self, name: str) -> Column:
        offset, divisor = self.scales[name]
        return (F.col(quoted(name)) - F.lit(offset).cast("double")) / divisor

    def restored(self, name: str, scaled: Column) -> Column:
        """Invert the scaling of column ``name``, e.g. to convert a prediction back to the label's original units."""
        offset, divisor = self.scales[name]
        return scaled * divisor + F.lit(offset).cast("double")

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.scales})
