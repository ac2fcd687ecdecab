"""Default symbols and companies for the built-in queries."""

from tickertone.jobs.forecasting import ForecastConfig

STUDY = ForecastConfig(
    target="QV", anchor="WXB", companies=("Orlune", "Tavrex", "Quvio")
)

WATCHLIST = ("tvrx", "orln", "qv")

# The company with a sparse sentiment series, and the reference company that defines its gaps.
SPARSE_COMPANY, GUIDE_COMPANY = "Orlune", "Quvio"
