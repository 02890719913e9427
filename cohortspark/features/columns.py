"""The roles of the modelling table's columns."""

TARGETS = ["revenue", "net_revenue", "cost"]
FUNCTION_FEATURE = "prior_value"
NUMERIC_FEATURES = [
    "segment", "annual_volume", "annual_fcl_volume", "annual_air_volume", "annual_lcl_volume",
    "reported_shipments", "reported_teu", "reported_indirect_teu", "prior_teu", "prior_indirect_teu",
    "prior_indirect_share",
]
IMPUTED_FEATURES = [FUNCTION_FEATURE, *NUMERIC_FEATURES]
CATEGORICAL_FEATURES = [
    "own_industry", "vendor_industry", "sector", "territory", "lead_source", "partners", "uses_ecommerce",
    "has_other_partners",
]
PREENCODED_FEATURES = ["is_exporter", "is_importer"]
ROW_ID = "client_id"
