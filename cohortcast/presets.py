"""Column names and constants for the two-year cost study."""

ROW_ID = "row_id"
PERSON_ID = "dupersid"
PERSON_KEY = ("panel", PERSON_ID)
# Sort key for deduplication: the record that sorts highest is a person's latest version.
VERSION_ORDER = ("recorded_at", ROW_ID)

# Maps each canonical measure in the wide panel to its source column aliases, in priority order.
DEFAULT_ALIASES = {
    "wgt_y1": ("longwt", "perwt"),
    "cost_y1": ("totexpy1",),
    "cost_y2": ("totexpy2",),
    "util_er_y1": ("ertoty1",),
    "util_rx_y1": ("rxtoty1",),
    "util_ip_y1": ("ipdisy1", "iptoty1"),
    "util_op_y1": ("optotvy1",),
    "util_ob_y1": ("obtotvy1",),
    "cost_ip_y1": ("iptexpy1",),
    "cost_er_y1": ("ertexpy1",),
    "cost_op_y1": ("optexpy1",),
    "cost_rx_y1": ("rxexpy1",),
    "age_y1": ("agey1x", "age1x"),
    "age_y2": ("agey2x", "age2x"),
    "sex": ("sex",),
    "race": ("racev1x", "racev2x", "racethnx"),
    "marry_y1": ("marry1x", "marryy1x"),
    "povcat_y1": ("povcaty1",),
    "povcat_y2": ("povcaty2",),
    "inscov_y1": ("inscovy1",),
    "inscov_y2": ("inscovy2",),
    "mnhlth_rd1": ("mnhlth1",),
    "mnhlth_rd3": ("mnhlth3",),
    "mnhlth_rd5": ("mnhlth5",),
    "rthlth_rd1": ("rthlth1",),
    "rthlth_rd5": ("rthlth5",),
    "diab_y1": ("diabdxy1", "diabdx"),
    "hibp_y1": ("hibpdxy1", "hibpdx"),
    "chol_y1": ("choldxy1", "choldx"),
    "cancer_y1": ("cancery1", "cancerdx"),
    "bmi_rd1": ("bmindx53",),
}
MEASURES = tuple(DEFAULT_ALIASES)
# Measures whose names contain one of these substrings are optional: no warning is logged if a source lacks them.
OPTIONAL_MEASURE_MARKERS = ("bmi", "ip")

# Medical price inflation factors that convert each year's dollars to 2025 dollars.
DEFAULT_PRICE_FACTORS = {
    2013: 1.45,
    2014: 1.41,
    2015: 1.37,
    2016: 1.32,
    2017: 1.28,
    2018: 1.24,
    2019: 1.20,
}

# Maps each cost column to the year it was incurred, as an offset from the panel's start year.
COST_YEAR_OFFSETS = {
    "cost_y1": 0,
    "cost_y2": 1,
    "cost_ip_y1": 0,
    "cost_er_y1": 0,
    "cost_op_y1": 0,
    "cost_rx_y1": 0,
}
COSTS = tuple(COST_YEAR_OFFSETS)
ADJUSTED_COSTS = tuple(f"{cost}_adj" for cost in COSTS)
UTILIZATION_COUNTS = (
    "util_er_y1",
    "util_rx_y1",
    "util_ip_y1",
    "util_op_y1",
    "util_ob_y1",
)
AGES = ("age_y1", "age_y2")
HEALTH_RATINGS = ("mnhlth_rd1", "mnhlth_rd3", "mnhlth_rd5", "rthlth_rd1", "rthlth_rd5")
DIAGNOSES = ("diab_y1", "hibp_y1", "chol_y1", "cancer_y1")
DIAGNOSIS_FLAGS = tuple(f"{diagnosis}_flag" for diagnosis in DIAGNOSES)

YES_CODE = 1
ADULT_AGE = 18
# Lower bounds of spending tiers 1 to 3, in 2025 dollars.
RISK_BUCKET_EDGES = (5000, 15000, 30000)
# Mental health is rated 1 (excellent) to 5 (poor). The flag and interaction term intentionally use different thresholds.
MENTAL_ADVERSE_THRESHOLD = 2
MENTAL_INTERACTION_MIN_RATING = 4

# Cohort quantiles that define low year-1 cost and the two year-2 labels.
LOW_COST_QUANTILE = 0.5
LATENT_EVENT_QUANTILE = 0.85
HIGH_COST_QUANTILE = 0.9
LATENT_LABEL = "latent_event_y2"
HIGH_COST_LABEL = "high_cost_y2"

CONTRAST_FEATURES = (
    "age_y1",
    "chronic_count",
    "mnhlth_rd1",
    "util_er_y1",
    "util_ip_y1",
    "util_ob_y1",
    "util_rx_y1",
)

SEGMENT_FEATURES = ("util_er_y1", "util_ip_y1", "util_ob_y1", "util_rx_y1")
SEGMENT_PROFILE_MEASURES = (*SEGMENT_FEATURES, "cost_y2_adj", "age_y1")
SEGMENT_COUNT = 4
# Preset centroids for low utilization, inpatient, emergency and managed chronic care. Values are in SEGMENT_FEATURES order.
CARE_PROFILES = ((0, 0, 1, 1), (1, 1, 8, 14), (2, 0, 4, 4), (0, 0, 13, 20))

NUMERIC_INPUTS = (
    "age_y1",
    "chronic_count",
    "mnhlth_rd1",
    "rthlth_rd1",
    "util_ip_y1",
    "util_er_y1",
    "util_op_y1",
    "util_rx_y1",
    "cost_y1_adj",
    "interact_chronic_mental",
    "ratio_er_office",
)
CATEGORICAL_INPUTS = ("sex", "race", "marry_y1", "povcat_y1", "inscov_y1")
# Forecasting jobs train on panels that start before this year.
FIRST_FORECAST_YEAR = 2018

SEED = 42
# A row is predicted positive when its score is strictly above this threshold.
DECISION_THRESHOLD = 0.5

# Preset risk scorecard: log-odds coefficients for unscaled inputs, and imputation values for missing inputs.
SCORECARD_INTERCEPT = -3.4821573
SCORECARD_WEIGHTS = {
    "age_y1": 0.02,
    "chronic_count": 0.55,
    "mnhlth_rd1": 0.12,
    "util_er_y1": 0.25,
    "util_ip_y1": 0.5,
    "util_rx_y1": 0.04,
    "cost_y1_adj": 0.00002,
}
SCORECARD_FILL_VALUES = {"mnhlth_rd1": 2.0}
