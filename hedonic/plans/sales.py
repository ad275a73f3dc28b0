"""Column roles of the house-sale tables.

The operators are generic; this module names the columns of the sale
records, the requests and the feed so the jobs can bind them in one place.
"""

KEY = "sale_id"
RECORDED_AT = "recorded_at"
LABEL = "sale_price"
FOLD = "fold"
NEIGHBORHOOD = "neighborhood"
QUALITY = "overall_qual"
LIVING_AREA = "gr_liv_area"

# The eight variables of the key-variable summary, in report order.
SUMMARY_VARIABLES = ["sale_price", "overall_qual", "gr_liv_area", "total_bsmt_sf",
                     "garage_cars", "year_built", "lot_area", "full_bath"]

# The core numeric predictors, in report order.
CORE_PREDICTORS = ["overall_qual", "gr_liv_area", "total_bsmt_sf", "garage_cars",
                   "year_built", "lot_area", "full_bath", "tot_rms_abv_grd"]

# Categorical model inputs.
MODEL_CATEGORIES = ["neighborhood", "ms_zoning", "kitchen_qual", "exter_qual"]

# Numeric inputs of the models, raw (before derived terms), in table order.
MODEL_NUMERICS = ["overall_qual", "overall_cond", "gr_liv_area", "total_bsmt_sf",
                  "garage_cars", "year_built", "lot_area", "full_bath", "tot_rms_abv_grd"]

PREVIEW_COLUMNS = ["sale_id", "overall_qual", "gr_liv_area", "year_built",
                   "neighborhood", "sale_price"]

# Names of the constant benchmark and the widest model of the ladder.
BENCHMARK_SPEC = "m0"
WIDEST_SPEC = "m5"
CORE_NUMERIC_SPEC = "m2"
QUALITY_SPEC = "m1"
CATEGORICAL_SPEC = "m3"
