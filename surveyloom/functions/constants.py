"""Parameters of the welfare measures, with their default values."""

from __future__ import annotations

# Base years of the price factors: CPI and PPP columns exist for each.
PPP_YEARS = (2011, 2017, 2021)

# International poverty lines in dollars a day, with the PPP year they apply to.
# The column suffix is the line in cents: poor_190ln is $1.90 at 2011 PPP.
POVERTY_LINES = (
    (2011, 1.90), (2011, 3.20), (2011, 5.50),
    (2017, 2.15), (2017, 3.65), (2017, 6.85),
    (2021, 3.00), (2021, 4.20), (2021, 8.30),
)

# Headline line: $3.00 a day at 2021 PPP.
HEADLINE_LINE = "poor_300ln"
HEADLINE_VALUE = 3.0

# Countries whose price factors are split into rural (0) and urban (1) levels;
# elsewhere the national level (2) applies.
SPLIT_PRICE_LEVEL_CODES = ("CHN", "IND")
NATIONAL_LEVEL = 2

# Education completion thresholds on (educat7, educat5, educat4).
EDUCATION_THRESHOLDS = {
    "educ_com1": (3, 3, 2),
    "educ_com2": (3, 4, 5),
    "educ_com3": (4, 5, 6),
}
# Alternative thresholds in which each scale is compared with its own levels.
EDUCATION_THRESHOLDS_ALIGNED = {
    "educ_com1": (3, 3, 2),
    "educ_com2": (5, 4, 3),
    "educ_com3": (6, 5, 4),
}

# Primary columns filled row by row from an alias when NULL.
ALIASES = (("code", "countrycode"), ("hhsize", "hsize"), ("weight", "weight_p"), ("subnatid1", "subnatid"))

# Types of person columns that the measures use but the dictionary, which describes outputs, does not list.
INPUT_TYPES = {"age": "int", "relationharm": "int"}

# Person columns that must be present for a row to enter the welfare measures.
REQUIRED_PERSON_COLUMNS = ("welfare", "weight", "urban")

# Household-level columns that identify a household row together with hhid.
HOUSEHOLD_CONSTANTS = (
    "code", "year", "survname", "urban", "hhsize", "subnatid1", "subnatid2", "strata", "psu",
    "int_day", "cooksource", "internet", "ownhouse", "roof", "wall", "floor", "electricity",
    "water_source", "rooms", "fridge", "tv",
)

# Attributes taken from the household head.
HEAD_ATTRIBUTES = (
    "male", "njobs", "lstatus", "empstat", "ocusec", "industrycat10", "industrycat4", "occup",
    "lstatus_year", "empstat_year", "ocusec_year", "industrycat10_year", "industrycat4_year",
    "occup_year",
)

ADULT_AGE = 15
OLD_AGE = 65

# Area-module columns dropped before joining to persons.
AREA_DROP_COLUMNS = ("survname", "urban")
AREA_DROP_SUFFIXES = ("_m1", "_sy", "_ref")

# Quality gates.
MISSING_MONTH_LIMIT = 0.5
HEADCOUNT_DIGITS = 1
OFFICIAL_LINE = 3.0
OFFICIAL_LEVEL = "national"

# Registry values.
SOURCE_TAG = "GMD"
COUNTRY_NAME_FIXES = {"CIV": "Côte d`Ivoire"}

# Catalog selection.
COLLECTION = "GMD"
AREA_MODULE = "SPAT"
PERSON_MODULES = ("ALL", "GPWG")

# Locations and weather.
EXCLUDED_POLYGON_CODES = ("FJI",)
WEATHER_MAX_BYTES = 500 * 1024 * 1024
WEATHER_INDICES = (
    "haz_t", "haz_tn", "haz_tx", "haz_dtr", "haz_tnn", "haz_txx", "haz_tx35", "haz_tx40", "haz_tr",
    "haz_r", "haz_r01", "haz_sdii", "haz_rx1day", "haz_rx5day", "haz_r10", "haz_r20", "haz_mrsos",
    "haz_spi6", "haz_spei6",
)
