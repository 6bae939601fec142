"""Column-name presets of the steel laboratory's tables.

Functions across the library take column names as arguments; these lists are the defaults.
"""

# Measured properties of a tensile test, in the order the laboratory lists them.
SPECIMEN_TARGETS = [
    "reduction_of_area",
    "elongation_10",
    "elongation_5",
    "tensile_strength",
    "yield_point",
]

# Columns of a specimen row as stored.
SPECIMEN_COLUMNS = [
    "specimen_id",
    "grade",
    "heat_no",
    "treatment_no",
    "reduction_of_area",
    "elongation_10",
    "elongation_5",
    "tensile_strength",
    "yield_point",
    "tested_at",
    "recorded_at",
    "lab",
    "remark",
]

# Lookup names with the specimen columns that form each key, joined by '-'.
LOOKUP_KEYS = {
    "chemistry": ["grade", "heat_no"],
    "microstructure": ["grade", "heat_no", "treatment_no"],
    "heat_treatment": ["grade", "treatment_no"],
}
LOOKUP_ORDER = ["chemistry", "microstructure", "heat_treatment"]

# Attribute names of each lookup's entries; chemistry values are read as numbers.
CHEMISTRY_COLUMNS = ["C", "Mn", "Si", "P", "S", "Cr", "Mo", "V", "Ni", "Cu"]
MICROSTRUCTURE_COLUMNS = ["phase", "grain_size", "inclusion_rating", "hardness_hb"]
HEAT_TREATMENT_COLUMNS = ["steps", "furnace"]
LOOKUP_COLUMNS = {
    "chemistry": CHEMISTRY_COLUMNS,
    "microstructure": MICROSTRUCTURE_COLUMNS,
    "heat_treatment": HEAT_TREATMENT_COLUMNS,
}
NUMERIC_LOOKUPS = {"chemistry"}

# Reserved lookup key whose values name the value positions.
HEADER_KEY = "column_names"

# Modelling sheet: element columns as stored, packed extra elements, category columns, targets.
SHEET_ELEMENTS = ["C", "Mn", "Si", "P", "S", "Cr", "Mo", "V", "Ni"]
EXTRA_ELEMENTS = ["Cu", "Al"]
FEATURE_ELEMENTS = SHEET_ELEMENTS + EXTRA_ELEMENTS
OTHER_COLUMN = "other"
CATEGORY_COLUMNS = [
    "melting_method",
    "hot_working_mode",
    "hot_working_process",
    "hot_working_state",
    "hot_working_state_1",
]
SHEET_TARGETS = ["yield_strength", "tensile_strength", "elongation", "reduction_of_area"]
SHEET_TEXT_COLUMNS = SHEET_ELEMENTS + [OTHER_COLUMN] + CATEGORY_COLUMNS + SHEET_TARGETS
FEATURE_COLUMNS = FEATURE_ELEMENTS + CATEGORY_COLUMNS

# Full-width comma that separates packed element tokens and heat-treatment steps.
FULLWIDTH_COMMA = "，"

# Chinese target names used by stored reports, with their display labels.
TARGET_LABELS = {
    "屈服强度": "yield_strength",
    "延伸率": "elongation",
    "抗拉强度": "Tensile_strength",
    "断面收缩率": "Reduction_of_section",
}
# Chinese report names of the sheet targets, bound by meaning.
SHEET_TARGET_NAMES = {
    "yield_strength": "屈服强度",
    "tensile_strength": "抗拉强度",
    "elongation": "延伸率",
    "reduction_of_area": "断面收缩率",
}

# The network of the property models: input width, hidden widths, one output.
MLP_LAYERS = [16, 32, 16, 8, 1]
