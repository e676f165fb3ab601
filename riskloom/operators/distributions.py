"""Compute histograms, kernel density estimates and medians of numeric columns for plotting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from riskloom.functions.scalar import finite, number
from riskloom.functions.sql import literal, quote
from riskloom.operators.columns import melt, attach_column_names, project, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.quantiles import MEDIAN, group_quantiles
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import drop_null_rows
from riskloom.runtime import checkpoint_frame

DEFAULT_BINS = 50
CURVE_POINTS = 200

# Number of bandwidths a density curve extends beyond the minimum and maximum values.
CURVE_MARGIN = 3

# Densities below this threshold are reported as 0.
DENSITY_FLOOR = 1e-30

# Kernels are truncated where they are too small to change any digit of a density above the floor.
_NEGLIGIBLE_DENSITY = DENSITY_FLOOR * 1e-16

# Approximate curves bin values into cells 1/64 of a bandwidth wide, keeping the error below 0.2%.
_CELLS_PER_BANDWIDTH = 64


class Distributions:
    """Distribution statistics for a DataFrame's numeric columns, overall or per class.

    Rows with a NULL class are excluded. Histograms and density curves use only finite values, and
    share a single pass that computes each column's count, range and standard deviation.
    """

    def __init__(
        self, frame: DataFrame, columns: Sequence[str], by: str | None = None
    ) -> None:
        self._columns = list(columns)
        self._classes = [by] if by else []
        self._keys = ["column_no", *self._classes]
        non_null_df = drop_null_rows(frame, self._classes)
        self._values = melt(non_null_df, map(quote, columns), self._classes)
        self._finite = self._values.filter(f"{finite('value')} IS NOT NULL")

    @cached_property
    def moments(self) -> DataFrame:
        """Each distribution's count, range and standard deviation, computed on first use."""
        agg_exprs = {
            "value_count": "count(1)",
            "low": "min(value)",
            "high": "max(value)",
            "deviation": "stddev_samp(value)",
        }
        return checkpoint_frame(summarize(self._finite, self._keys, agg_exprs))

    def histograms(self, bins: int = DEFAULT_BINS) -> DataFrame:
        """Compute equal-width histograms with counts and densities, including empty bins."""
        return self._histograms(self.moments, str(bins))

    def adaptive_histograms(self, max_bins: int = DEFAULT_BINS) -> DataFrame:
        """Compute histograms, choosing bin counts by the Freedman-Diaconis rule on exact quartiles."""
        quantiles = {"low": 0.0, "q25": 0.25, "q75": 0.75, "high": 1.0}
        ranges_df = group_quantiles(self._finite, "value", self._keys, quantiles)
        # Subtract an epsilon so floating-point error cannot round an integer bin count up by one.
        fd_bins_expr = "try_divide(high - low, 2 * (q75 - q25) * pow(value_count, -1D / 3)) - 1e-9D"
        bins_expr = f"if(q75 = q25, floor(sqrt(value_count)), {fd_bins_expr})"
        return self._histograms(
            checkpoint_frame(ranges_df), f"int(ceil(least({bins_expr}, {max_bins})))"
        )

    def _histograms(self, ranges_df: DataFrame, bins: str) -> DataFrame:
        padded_bounds = {
            "low": "if(low = high, low - 0.5D, low)",
            "high": "if(low = high, high + 0.5D, high)",
        }
        bin_specs_df = project(
            with_columns(ranges_df, padded_bounds),
            [*self._keys, "low", "high"],
            {"total": "value_count", "bins": bins},
        )
        bin_index = "int(least(bins - 1, floor(try_divide(bins * (value - low), high - low)))) + 1"
        binned_df = with_columns(
            LookupTable(bin_specs_df, self._keys).attach_to(self._finite),
            {"bin": bin_index},
        )
        counts_df = summarize(binned_df, [*self._keys, "bin"], {"found": "count(1)"})
        all_bins_df = bin_specs_df.selectExpr("*", "explode(sequence(1, bins)) AS bin")
        width = "((high - low) / bins)"
        count = "coalesce(found, 0)"
        histogram_exprs = {
            "bin_start": number(f"low + (bin - 1) * {width}"),
            "bin_end": number(f"low + bin * {width}"),
            "value_count": count,
            "density": f"try_divide({count}, total * {width})",
        }
        joined_df = all_bins_df.join(counts_df, [*self._keys, "bin"], "left")
        return attach_column_names(
            project(joined_df, [*self._keys, "bin"], histogram_exprs), self._columns
        )

    def densities(
        self, num_points: int = CURVE_POINTS, approximate: bool = False
    ) -> DataFrame:
        """Compute Gaussian kernel density estimates with Scott's bandwidth, skipping constant columns.

        Equal values share one weighted kernel, as do nearby values if ``approximate`` is set. Each
        kernel is evaluated only at grid points within its cutoff radius, which shrinks as the row
        count grows.
        """
        grids_df = self._grids(num_points)
        values_df = LookupTable(grids_df, self._keys).attach_to(self._finite)
        quantized_value = f"rint((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})"
        cell = quantized_value if approximate else "value"
        kernels_df = summarize(
            with_columns(values_df, {"cell": cell}),
            [*grids_df.columns, "cell"],
            {
                "centre": "avg(value)" if approximate else "min(value)",
                "weight": "count(1)",
            },
        )
        first_index = "int(greatest((centre - reach - start) / step, 0))"
        last_index = (
            f"int(least((centre + reach - start) / step + 1, {num_points - 1}))"
        )
        kernel_points_df = kernels_df.selectExpr(
            "*", f"explode(sequence({first_index} + 1, {last_index} + 1)) AS point"
        )
        x = "(start + (point - 1) * step)"
        distance = f"(({x} - centre) / bandwidth)"
        agg_exprs = {"mass": f"sum(weight * exp(-{distance} * {distance} / 2))"}
        kernel_sums_df = summarize(kernel_points_df, [*self._keys, "point"], agg_exprs)

        all_points_df = grids_df.selectExpr(
            "*", f"explode(sequence(1, {num_points})) AS point"
        )
        density = (
            f"mass / (value_count * bandwidth * {literal(math.sqrt(2 * math.pi))})"
        )
        curve_exprs = {
            "x": x,
            "density": f"if({density} >= {literal(DENSITY_FLOOR)}, {density}, 0D)",
        }
        joined_df = all_points_df.join(kernel_sums_df, [*self._keys, "point"], "left")
        return attach_column_names(
            project(joined_df, [*self._keys, "point"], curve_exprs), self._columns
        )

    def _grids(self, num_points: int) -> DataFrame:
        """Compute each density curve's bandwidth, evaluation grid and kernel cutoff radius."""
        bandwidths_df = with_columns(
            self.moments, {"bandwidth": finite("deviation * pow(value_count, -0.2D)")}
        )
        exponent = f"-ln({literal(_NEGLIGIBLE_DENSITY)}) - ln(bandwidth)"
        grid_exprs = {
            "start": f"low - {CURVE_MARGIN} * bandwidth",
            "step": f"(high - low + {2 * CURVE_MARGIN} * bandwidth) / {num_points - 1}",
            "reach": f"bandwidth * sqrt(2 * greatest({exponent}, 0))",
        }
        non_constant_df = bandwidths_df.filter("low < high AND bandwidth > 0")
        return project(
            non_constant_df, [*self._keys, "value_count", "bandwidth"], grid_exprs
        )

    def medians(self) -> DataFrame:
        """Compute ``value_count`` and the exact ``median_value``, including infinite values."""
        medians_df = group_quantiles(self._values, "value", self._keys, MEDIAN)
        return attach_column_names(medians_df, self._columns)

    def estimated_quartiles(self, rank_error: float = 0.001) -> DataFrame:
        """Compute ``value_count`` and approximate quartiles of finite values, usually in one pass."""
        quantiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
        quartiles_df = group_quantiles(
            self._values, finite("value"), self._keys, quantiles, rank_error
        )
        return attach_column_names(quartiles_df, self._columns)
