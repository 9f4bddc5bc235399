"""Panel periods and the day ranges covered by each lag window."""

from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import collect_bounded
from tillcast.functions.literals import nested_literal
from tillcast.functions.predicates import all_not_null
from tillcast.schema import HOUSEHOLD, WEEK, WEEK_LABEL_PREFIX

HISTORY_COL = "_history"

# Calendar size depends on the number of days of history, not on the number of lines or households.
MAX_DAYS = 1_000_000

_WORD_BITS = 64


@dataclass(frozen=True)
class PanelSpec:
    """Panel configuration: target category, period layout and column names.

    Periods are counted back from the last day of the log and identified by their end day. With
    ``sliding``, a period that ends on a day without sales anchors its windows to the most recent
    day with a sale. ``lines_per_row`` names the line count column of a pre-aggregated log.
    """

    entity: str = HOUSEHOLD
    basket: str = "basket_id"
    day: str = "day_no"
    category: str = "commodity_desc"
    target: str = "EGGS"
    lines_per_row: str | None = None
    period: str = WEEK
    flag_prefix: str = "egg_week"
    period_days: int = 7
    lags: int = 3
    sliding: bool = False

    def __post_init__(self) -> None:
        if self.period_days < 1 or self.lags < 0:
            raise ValueError(
                "period_days must be positive and lags must not be negative"
            )

    @property
    def flags(self) -> list[str]:
        """The label column, followed by the lag columns."""
        return [f"{self.flag_prefix}{lag}" for lag in range(self.lags + 1)]

    @property
    def log_columns(self) -> list[str]:
        """The log columns required to build the basic panel."""
        return [self.entity, self.basket, self.day, self.category]

    def is_target(self) -> Column:
        """Whether a line's category exactly matches the target. Never null."""
        return F.col(self.category).eqNullSafe(self.target)

    def line_count(self) -> Column:
        """Return the activity aggregate: the number of lines with a non-null basket."""
        if self.lines_per_row is None:
            return F.count(self.basket)
        return F.sum(
            F.when(all_not_null(self.basket), F.col(self.lines_per_row)).otherwise(0)
        )

    def period_end(self, origin: int | Column) -> Column:
        """Return the last day of a line's period, with periods aligned so one ends on ``origin``."""
        day = F.col(self.day).cast("bigint")
        return (day + F.pmod(origin - day, F.lit(self.period_days))).cast("int")


FIXED_WEEKS = PanelSpec()
SLIDING_WEEKS = PanelSpec(sliding=True)


def week_label(week: Column) -> Column:
    """Return the display name of a week."""
    return F.concat(F.lit(WEEK_LABEL_PREFIX), week.cast("string"))


@dataclass(frozen=True)
class Calendar:
    """Maps each period to its anchor, the day on which its label window ends.

    Purchase histories are bitmaps with one bit per lag window. A single fixed-width bitwise
    aggregate reduces a log to histories, and the panel is derived from them without a join or a
    sort, so its cost depends on neither the number of lags nor the size of the largest household.

    A history is an array of 64-bit words. If the log ends on day 704, bit 0 of one word represents
    days 698 to 704, bit 1 represents days 691 to 697, and so on. Additional words hold older
    windows and the windows of sliding periods that are not aligned to this grid.
    """

    spec: PanelSpec
    anchors: Mapping[int, int | None]

    @classmethod
    def of_log(cls, lines: DataFrame, spec: PanelSpec) -> "Calendar":
        """Build a calendar of all periods whose oldest lag is a complete period of the log."""
        if spec.sliding:
            sale_days = _collect_sale_days(lines, spec)
            periods = (
                _get_period_ends(sale_days[0], sale_days[-1], spec) if sale_days else []
            )
            return cls(spec, _snap_to_sale_days(periods, sale_days))
        first_day, last_day = lines.agg(F.min(spec.day), F.max(spec.day)).first()
        periods = (
            [] if first_day is None else _get_period_ends(first_day, last_day, spec)
        )
        return cls(spec, {period: period for period in periods})

    @classmethod
    def at_cutoffs(
        cls, lines: DataFrame, cutoffs: Iterable[int], spec: PanelSpec
    ) -> "Calendar":
        """Build one period per cutoff day. Sliding periods before the first sale have no anchor."""
        if spec.sliding:
            return cls(
                spec, _snap_to_sale_days(cutoffs, _collect_sale_days(lines, spec))
            )
        return cls(spec, {cutoff: cutoff for cutoff in cutoffs})

    def window_ends(self, period: int) -> list[int]:
        """Return the last day of a period's label window and of each of its lag windows."""
        anchor = self.anchors[period]
        end = period if anchor is None else anchor
        return [end - lag * self.spec.period_days for lag in range(self.spec.lags + 1)]

    def history(self, condition: Column) -> Column:
        """Aggregate a group into a bitmap of the windows with a line matching ``condition``."""
        day = F.col(self.spec.day)
        period_days = self.spec.period_days
        words = []
        for word_end in self._words:
            in_word = day.between(word_end - _WORD_BITS * period_days + 1, word_end)
            bit_offset = ((word_end - day) / period_days).cast("int")
            bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
            words.append(F.bit_or(F.when(condition & in_word, bit_mask).otherwise(0)))
        return F.array(*words).cast("array<bigint>").alias(HISTORY_COL)

    def merged_history(self) -> Column:
        """Aggregate a group's history bitmaps with a bitwise OR."""
        words = [
            F.bit_or(F.col(HISTORY_COL)[index]) for index in range(len(self._words))
        ]
        return F.array(*words).cast("array<bigint>").alias(HISTORY_COL)

    def unroll(
        self, histories_df: DataFrame, periods: Iterable[int] | None = None
    ) -> DataFrame:
        """Explode each history into one row of flags per period, by default for all periods."""
        spec = self.spec
        period_bits = [
            {
                "period": period,
                "bits": [self._bit(end) for end in self.window_ends(period)],
            }
            for period in (self.anchors if periods is None else periods)
        ]
        period_bits_lit = nested_literal(
            period_bits, "array<struct<period: int, bits: array<int>>>"
        )
        flags = {}
        for lag, name in enumerate(spec.flags):
            bit_index = F.col("_bits")[lag]
            word = F.col(HISTORY_COL)[(bit_index / _WORD_BITS).cast("int")]
            flags[name] = F.getbit(word, bit_index % _WORD_BITS).cast("int")
        exploded_df = histories_df.select(
            "*", F.inline(period_bits_lit).alias(spec.period, "_bits")
        )
        return exploded_df.withColumns(flags).drop(HISTORY_COL, "_bits")

    def unroll_latest(self, histories_df: DataFrame) -> DataFrame:
        """Return the flag rows for the latest period only."""
        return self.unroll(histories_df, sorted(self.anchors)[-1:])

    def count_periods(self, flags_by_lag: Mapping[int, int]) -> Column:
        """Count the periods of a log in which a history has the given flags; lag 0 is the label.

        This avoids an explode: shifting the bitmap by a lag aligns that flag with its period's bit.
        """
        if self.spec.sliding or self.spec.lags >= _WORD_BITS:
            raise ValueError(
                f"counting needs fixed periods and under {_WORD_BITS} lags"
            )
        count_exprs = ["0"]
        for period_offset in range(0, len(self.anchors), _WORD_BITS):
            word_index = len(self._words) - 1 - period_offset // _WORD_BITS
            unused_bits = max(0, period_offset + _WORD_BITS - len(self.anchors))
            masks = [f"shiftrightunsigned(-1L, {unused_bits})"]
            for lag, is_set in flags_by_lag.items():
                bits = f"shiftrightunsigned({HISTORY_COL}[{word_index}], {lag})"
                if lag and word_index:
                    bits += f" | shiftleft({HISTORY_COL}[{word_index - 1}], {_WORD_BITS - lag})"
                masks.append(f"({bits})" if is_set else f"~({bits})")
            count_exprs.append(f"bit_count({' & '.join(masks)})")
        return F.expr(" + ".join(count_exprs))

    @cached_property
    def _last_period(self) -> int:
        return max(self.anchors)

    def _word_of(self, window_end: int) -> int:
        """Return the key of a window's word: the end day of its 64 consecutive windows."""
        periods_back = (self._last_period - window_end) // self.spec.period_days
        return window_end + periods_back % _WORD_BITS * self.spec.period_days

    @cached_property
    def _words(self) -> dict[int, int]:
        """Mapping from each word's end day to its index in the history array."""
        ends = (end for period in self.anchors for end in self.window_ends(period))
        return {
            word_end: index
            for index, word_end in enumerate(sorted(set(map(self._word_of, ends))))
        }

    def _bit(self, window_end: int) -> int:
        """Return a window's bit index across all words of the bitmap."""
        word_end = self._word_of(window_end)
        return (
            self._words[word_end] * _WORD_BITS
            + (word_end - window_end) // self.spec.period_days
        )


def _collect_sale_days(lines: DataFrame, spec: PanelSpec) -> list[int]:
    days_df = lines.filter(all_not_null(spec.day)).select(spec.day).distinct()
    return sorted(
        day for (day,) in collect_bounded(days_df, MAX_DAYS, "days with sales")
    )


def _get_period_ends(first_day: int, last_day: int, spec: PanelSpec) -> list[int]:
    n_days = last_day - first_day + 1
    if n_days > MAX_DAYS:
        raise ValueError(
            f"the log runs from day {first_day} to day {last_day}; check its days"
        )
    n_periods = n_days // spec.period_days - spec.lags
    return [last_day - offset * spec.period_days for offset in range(n_periods)]


def _snap_to_sale_days(
    periods: Iterable[int], sale_days: list[int]
) -> dict[int, int | None]:
    positions = {period: bisect_right(sale_days, period) for period in periods}
    return {
        period: sale_days[index - 1] if index else None
        for period, index in positions.items()
    }
