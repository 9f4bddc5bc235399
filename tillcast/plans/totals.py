"""Incrementally maintained aggregates, and the household features derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.frames import create_local_df
from tillcast.functions.predicates import any_of, all_not_null, to_indicator
from tillcast.operators.calendar import FIXED_WEEKS
from tillcast.operators.changes import DELETED, INSERTED, UPDATED
from tillcast.operators.features import DISCOUNT_COL, SPEND_COL
from tillcast.plans.stored_log import SIGN_COL, Store, to_signed_rows
from tillcast.schema import ACTIVITY, HOUSEHOLD, schema_for_columns
from tillcast.session import checkpoint
from tillcast.sources.keyed_table import ACTION

N_ROWS_COL = "n_rows"

# Amounts of this magnitude or more are summed separately. Otherwise a barcode entered as a price
# would cause floating-point precision loss in the total that persists after the row is corrected.
_LARGE_VALUE_THRESHOLD = 1e6


class IncrementalTotals:
    """A persisted table of row counts and sums of ``measures`` per non-null key.

    An update subtracts the old versions of changed rows and adds the new ones. It reads only the
    totals of the affected keys and never rescans their source rows. Keys with no rows are deleted.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        source: StructType,
        keys: Mapping[str, Column],
        measures: Mapping[str, Column],
    ):
        self.columns = source.names
        self._keys = keys
        self._measures = {N_ROWS_COL: F.lit(1), **measures}
        schema = self._sums(create_local_df(store.spark, [], source), F.lit(1)).schema
        self.table = store.table(name, list(keys), schema.toNullable())
        self.tables = [self.table]

    def load(self, df: DataFrame, version: int) -> None:
        """Aggregate all rows and overwrite the stored totals."""
        self.table.replace(checkpoint(self._sums(df, F.lit(1))), version)

    def update(self, signed_df: DataFrame, version: int) -> DataFrame:
        """Apply signed change rows and return the changed totals, also as signed rows."""
        keys = list(self._keys)
        measures = list(self._measures)
        sums_df = self._sums(signed_df, F.col(SIGN_COL))
        deltas_df = checkpoint(
            sums_df.filter(any_of(F.col(name) != 0 for name in measures))
        )
        existing_df = self.table.lookup(deltas_df).select(
            *keys, F.struct("*").alias("old")
        )
        action = (
            F.when(F.col(N_ROWS_COL) == 0, DELETED)
            .when(all_not_null("old"), UPDATED)
            .otherwise(INSERTED)
        )
        changes_df = (
            deltas_df.join(existing_df.hint("merge"), keys, "left")
            .withColumns(
                {name: F.col(name) + F.zeroifnull(f"old.{name}") for name in measures}
            )
            .withColumn(ACTION, action)
        )
        new_row = F.when(F.col(ACTION) != DELETED, F.struct(*keys, *measures))
        return to_signed_rows(
            self.table.upsert(changes_df, version), F.col("old"), new_row
        )

    def _sums(self, df: DataFrame, sign: Column) -> DataFrame:
        key_cols = (key.alias(name) for name, key in self._keys.items())
        signed_cols = (
            (sign * F.zeroifnull(col)).alias(name)
            for name, col in self._measures.items()
        )
        agg_exprs = (F.sum(name).alias(name) for name in self._measures)
        keyed_df = df.select(*key_cols, *signed_cols).filter(all_not_null(*self._keys))
        return keyed_df.groupBy(*self._keys).agg(*agg_exprs)


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its column, for use as keys or measures."""
    return {name: F.col(name) for name in names}


class StoredFeatures:
    """Household activity and basket averages, derived from basket- and household-level totals."""

    columns: Sequence[str] = (
        HOUSEHOLD,
        "basket_id",
        "commodity_desc",
        SPEND_COL,
        DISCOUNT_COL,
    )

    def __init__(self, store: Store):
        # Lines with a null basket_id form one group per household. It adds nothing to the
        # features but keeps the household in the output.
        has_basket = all_not_null("basket_id")
        keys = {
            "basket": F.zeroifnull("basket_id"),
            HOUSEHOLD: F.col(HOUSEHOLD),
            "real": has_basket,
        }
        filters = {
            DISCOUNT_COL: has_basket,
            SPEND_COL: has_basket & ~FIXED_WEEKS.is_target(),
        }
        measures = {
            ACTIVITY: to_indicator(has_basket),
            "other_lines": to_indicator(filters[SPEND_COL]),
        }
        for name, condition in filters.items():
            measures |= _split_by_magnitude(name, F.when(condition, F.col(name)))
        self._baskets = IncrementalTotals(
            store, "baskets", schema_for_columns(*self.columns), keys, measures
        )

        basket_counts = {
            "baskets": to_indicator(F.col("real")),
            "spend_baskets": to_indicator(F.col("other_lines") > 0),
        }
        basket_schema = self._baskets.table.schema
        household_measures = basket_counts | columns_by_name(*measures)
        self._households = IncrementalTotals(
            store,
            "households",
            basket_schema,
            columns_by_name(HOUSEHOLD),
            household_measures,
        )
        self.tables = [self._baskets.table, self._households.table]

    def read(self) -> DataFrame:
        """Return the current features for each household."""

        def mean_per_basket(name: str, count_col: str) -> Column:
            large_value_sum = F.when(
                F.col(f"n_outsized_{name}") > 0, F.col(f"outsized_{name}")
            )
            return F.try_divide(F.col(name) + F.zeroifnull(large_value_sum), count_col)

        return self._households.table.read().select(
            HOUSEHOLD,
            ACTIVITY,
            mean_per_basket(DISCOUNT_COL, "baskets").alias("avg_basket_discount"),
            mean_per_basket(SPEND_COL, "spend_baskets").alias("avg_basket_spend"),
        )

    def load(self, df: DataFrame, version: int) -> None:
        """Rebuild the basket and household totals from all purchase lines."""
        self._baskets.load(df, version)
        self._households.load(self._baskets.table.read(version), version)

    def update(self, signed_df: DataFrame, version: int) -> None:
        """Apply signed lines to the basket totals and propagate the changes to household totals."""
        self._households.update(self._baskets.update(signed_df, version), version)


def _split_by_magnitude(name: str, amount: Column) -> dict[str, Column]:
    is_large = F.abs(amount) >= _LARGE_VALUE_THRESHOLD
    return {
        name: F.when(~is_large, amount),
        f"outsized_{name}": F.when(is_large, amount),
        f"n_outsized_{name}": to_indicator(is_large),
    }
