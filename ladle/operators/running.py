"""Running measures that can be computed slice by slice; see ``ladle.operators.slicing``."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    collect_list,
    concat,
    flatten,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    rank,
    reverse,
    row_number,
    when,
)

from ladle.functions import ColumnLike, as_column


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningMeasure(ABC):
    """Base class for window measures over the current and preceding rows of a group."""

    # Whether peer rows (those with an equal sort key) contribute to the current row's value.
    includes_ties = False

    def __init__(self, value: ColumnLike):
        self.value = as_column(value)

    @abstractmethod
    def local(self, row_window: WindowSpec) -> Column:
        """Compute the measure within a single slice."""

    def contribution(self, row_window: WindowSpec) -> Column:
        """Return the row's input to the summary of its slice."""
        return self.value

    @abstractmethod
    def summarise(self, contribution: Column, position: Column) -> Column:
        """Aggregate a slice into the partial state needed by later slices."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Merge the summaries of the preceding slices."""

    @abstractmethod
    def combine(self, prefix: Column, local_value: Column) -> Column:
        """Compute the group-wide measure. ``prefix`` comes from ``carry``; null in the first slice."""


class RunningSum(RunningMeasure):
    """Cumulative sum of a non-null value."""

    includes_ties = True

    def local(self, row_window):
        return F.sum(self.value).over(row_window)

    def summarise(self, contribution, position):
        return F.sum(contribution)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, prefix, local_value):
        return coalesce(prefix, lit(0)) + local_value


class Rank(RunningSum):
    """One-based rank within the group. Ties share a rank and leave a gap, as in SQL ``RANK``."""

    includes_ties = False

    def __init__(self):
        super().__init__(lit(1))

    def local(self, row_window):
        return rank().over(row_window).cast("long")


class RowNumber(Rank):
    """Like ``Rank``, but tied rows get consecutive numbers. Use via ``SlicedGroups.number``."""

    def local(self, row_window):
        return row_number().over(row_window).cast("long")


class RunningMin(RunningMeasure):
    """Cumulative minimum, ignoring nulls."""

    includes_ties = True

    def local(self, row_window):
        return F.min(self.value).over(row_window)

    def summarise(self, contribution, position):
        return F.min(contribution)

    def carry(self, summary, slice_window):
        return F.min(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, prefix, local_value):
        return least(prefix, local_value)


class RunningMax(RunningMeasure):
    """Cumulative maximum, ignoring nulls."""

    includes_ties = True

    def local(self, row_window):
        return F.max(self.value).over(row_window)

    def summarise(self, contribution, position):
        return F.max(contribution)

    def carry(self, summary, slice_window):
        return F.max(summary).over(_preceding_rows_frame(slice_window))

    def combine(self, prefix, local_value):
        return greatest(prefix, local_value)


class PreviousNonNull(RunningMeasure):
    """The last non-null value before the current row. Sort keys must be unique within a group."""

    def local(self, row_window):
        return last(self.value, ignorenulls=True).over(
            _preceding_rows_frame(row_window)
        )

    def summarise(self, contribution, position):
        return max_by(contribution, when(contribution.isNotNull(), position))

    def carry(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(_preceding_rows_frame(slice_window))

    def combine(self, prefix, local_value):
        return coalesce(local_value, prefix)


class PrecedingValues(RunningMeasure):
    """An array of the values from up to ``count`` preceding rows, oldest first.

    Values must be non-null, and sort keys must be unique within a group.
    """

    def __init__(self, value: ColumnLike, count: int):
        super().__init__(value)
        self.count = count

    def local(self, row_window):
        lag_offsets = range(self.count, 0, -1)
        return array_compact(
            array(*[lag(self.value, n).over(row_window) for n in lag_offsets])
        )

    def contribution(self, row_window):
        return array_append(self.local(row_window), self.value)

    def summarise(self, contribution, position):
        return max_by(contribution, position)

    def carry(self, summary, slice_window):
        return flatten(
            collect_list(summary).over(slice_window.rowsBetween(-self.count, -1))
        )

    def combine(self, prefix, local_value):
        values = concat(coalesce(prefix, array()), local_value)
        return reverse(F.slice(reverse(values), 1, self.count))
