"""Expected incident counts per area, month and premise, for detecting local anomalies."""

from pyspark.sql import DataFrame

from blotter.analytics.incidents import Incidents
from blotter.functions.dates import YearRange
from blotter.operators.fitting import fit_margins
from blotter.sources.scratch import checkpoint

CELL_KEY = ["area", "month", "premis_cd"]
MARGINS = (["area", "month"], ["area", "premis_cd"], ["month", "premis_cd"])


def seasonal_premise_baseline(
    incidents: Incidents, years: YearRange | None = None, sweeps: int = 10
) -> DataFrame:
    """Compare observed counts to a baseline with all two-way interactions but no three-way term.

    A `ratio` well above 1 is not explained by the area's seasonality, its mix of premises or the
    premise's seasonality. Cells with a zero marginal total would be scaled to zero in the first
    sweep. They are excluded from the result but still take part in the fit.
    """
    filtered_incidents = incidents.dated(years).where(
        "area IS NOT NULL AND premis_cd IS NOT NULL"
    )
    observed = checkpoint(filtered_incidents.count_by(*CELL_KEY))
    # The area-month step scales all premises equally, and the next step zeroes those that never
    # occur in the area. Omitting these cells up front therefore changes no fitted value.
    area_months, area_premises, month_premises = (
        observed.select(m).distinct() for m in MARGINS
    )
    cells = area_months.join(area_premises, "area").join(observed, CELL_KEY, "left")
    fitted = fit_margins(cells.fillna(0, ["incidents"]), "incidents", MARGINS, sweeps)
    return fitted.join(month_premises, month_premises.columns, "left_semi").selectExpr(
        *CELL_KEY, "incidents", "expected", "incidents / expected AS ratio"
    )
