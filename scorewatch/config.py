"""Defaults shared by the operators.

These are domain conventions, not tuning knobs: the development window of the
production scorecards, the names of their score columns and the PSI thresholds
that separate a stable population from a minor or a major shift.
"""

import datetime as _dt

# Development window of the production scorecards: the 2019 reporting months.
DEV_START = _dt.date(2019, 1, 1)
DEV_END = _dt.date(2020, 1, 1)  # exclusive

# Score columns produced by the two production scorecards.
MODELS = ("score1", "score2")

# Ten score bands from deciles; the ends are fixed at the score range.
SCORE_MIN = 0.0
SCORE_MAX = 1000.0
N_BANDS = 10

# PSI guide lines, in percent: below MINOR is stable, below MAJOR a minor shift.
PSI_MINOR = 10.0
PSI_MAJOR = 25.0

# Reports leave out the latest months whose default outcome is not yet known.
OUTCOME_LAG = 13

# Applicant variables monitored for drift.
APPLICANT_VARIABLES = (
    "sex",
    "age",
    "months_in_residence",
    "months_in_the_job",
    "marital_status",
    "flag_res_phone",
    "quant_add_cards",
    "profession_code",
)

# Numeric applicant columns that are binned into quartiles before modelling.
BINNED_APPLICANT_COLUMNS = ("age", "months_in_residence", "months_in_the_job")
