"""Code tables used by the cleaning rules.

Keys are compared after trimming end spaces and upper-casing the stored value.
"""

# Label for any code that is missing, blank or unknown.
UNKNOWN = "n/a"

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes.
CRM_GENDER = {"F": "Female", "M": "Male"}

# CRM product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings, each group mapping to one label.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}

# ERP country codes mapped to names; other values pass through trimmed.
COUNTRY = {"Germany": ["DE"], "United States": ["US", "USA"]}

# Marker of the embedded total rows in the staffing report.
STATEWIDE = "Statewide"

# Earliest plausible birth date.
EARLIEST_BIRTHDATE = "1925-01-01"

# Admission register columns, in register order; three are integers, the rest text.
HEART_INTEGER_COLUMNS = ("age", "duration_of_stay", "duration_of_intensive_unit_stay")
HEART_COLUMNS = (
    "sno", "mrd_no", "doa", "dod", "age", "gender", "rural", "type_of_admission", "month_year",
    "duration_of_stay", "duration_of_intensive_unit_stay", "outcome", "smoking", "alcohol", "dm",
    "htn", "cad", "prior_cmp", "ckd", "hb", "tlc", "platelets", "glucose", "urea", "creatinine",
    "bnp", "raised_cardiac_enzymes", "ef", "severe_anaemia", "anaemia", "stable_angina", "acs",
    "stemi", "atypical_chest_pain", "heart_failure", "hfref", "hfnef", "valvular", "chb", "sss",
    "aki", "cva_infract", "cva_bleed", "af", "vt", "psvt", "congenital", "uti",
    "neuro_cardiogenic_syncope", "orthostatic", "infective_endocarditis", "dvt",
    "cardiogenic_shock", "shock", "pulmonary_embolism", "chest_infection",
)

# Laboratory columns of the admission register, stored as text.
HEART_LAB_COLUMNS = ("hb", "tlc", "platelets", "glucose", "urea", "creatinine", "bnp", "ef")

# Yes-or-no columns of the admission register, stored as '1' and '0'.
HEART_FLAG_COLUMNS = tuple(c for c in HEART_COLUMNS[HEART_COLUMNS.index("smoking") :] if c not in HEART_LAB_COLUMNS)

# Admission columns whose domains and NULLs are profiled.
HEART_PROFILED_COLUMNS = ("age", "gender", "duration_of_stay", "dm", "htn")

# Condition flags of the medical services table, in table order.
CONDITION_COLUMNS = (
    "overweight", "arthritis", "diabetes", "hyperlipidemia", "back_pain", "anxiety",
    "allergic_rhinitis", "reflux_esophagitis", "asthma",
)
