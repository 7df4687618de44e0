"""Default parameters of the early-warning method.

These values fix the published behaviour of the method (scopes, weights, model
sizes, thresholds).  Operators take them as keyword defaults so a caller can
override any of them.
"""

# Incident authorities kept in scope (after upper-casing and trimming).
AUTHORITIES = ("CAS", "CDMB")

# Reading scope: department and half-open year range [first, last + 1).
REGION = "MONTEVERDE"
FIRST_YEAR = 2020
LAST_YEAR = 2024

# Variable tags of the three reading feeds, in panel column order.
VARIABLES = ("temp", "prec", "hum")
READING_TABLES = {"temp": "temperature_obs", "prec": "rainfall_obs", "hum": "humidity_obs"}
INCIDENT_TABLE = "incident_reports"

# Severity weights of the impact counts.
SEVERITY_WEIGHTS = {
    "families_affected": 1.0,
    "homes_destroyed": 5.0,
    "homes_damaged": 2.0,
    "injured": 10.0,
    "deaths": 50.0,
}
IMPACT_COLUMNS = tuple(SEVERITY_WEIGHTS)

# Anomaly flag: |z| strictly above this many sample standard deviations.
ANOMALY_Z = 3.0

# Spatial fallback: earth radius and the nearby-match radius, in km.
EARTH_RADIUS_KM = 6371.0
NEARBY_RADIUS_KM = 100.0

# Rainy-season months of the calendar features.
RAINY_MONTHS = (4, 5, 10, 11)

# Chronological split and validation share.
TRAIN_RATIO = 0.80
VALIDATION_RATIO = 0.20

# Columns that are never model features.
NON_FEATURES = ("entity", "period", "label", "n_incidents")

# Bayesian fusion weights of rarity and precipitation anomaly evidence.
RARITY_WEIGHT = 0.15
PREC_ANOMALY_WEIGHT = 0.10
ODDS_EPS = 1e-8

# Markov risk states and their percentile cut points.
STATE_NAMES = ("low", "medium", "high")
STATE_QUANTILES = (0.33, 0.66)

# Alert score weights and levels, checked in this order (first met wins).
ALERT_WEIGHT_POSTERIOR = 0.70
ALERT_WEIGHT_MARKOV = 0.30
ALERT_LEVELS = (("red", 0.50), ("orange", 0.25), ("yellow", 0.10), ("none", 0.0))

# F1 threshold grid: evenly spaced points on [0.01, 0.99].
GRID_LO = 0.01
GRID_HI = 0.99
GRID_POINTS = 200
TYPE_GRID_POINTS = 100

# Model sizes (seed 42 throughout).
SEED = 42
RF_CLASSIFIER = dict(num_trees=300, max_depth=10, min_leaf=5)
GBT_CLASSIFIER = dict(rounds=200, max_depth=4, step=0.05, subsample=0.8)
LR_CLASSIFIER = dict(C=0.5, max_iter=2000)
RF_REGRESSOR = dict(num_trees=200, max_depth=8, min_leaf=5)
TYPE_FOREST_TREES = 100
FORECAST_TARGETS = (("temp_t1", "temp_mean", 1), ("prec_t1", "prec_mean", 1), ("prec_t3", "prec_mean", 3))
MIN_FORECAST_TEST_ROWS = 5
SMOTE_K = 5
KMEANS_K_MAX = 10
KMEANS_STARTS = 10
KMEANS_REFIT_STARTS = 20
TOP_TYPES = 5
TOP_ENTITIES = 15
