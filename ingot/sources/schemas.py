"""Declared schemas of the extracts and of the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql import types as T

from ingot.functions.codes import HEART_COLUMNS, HEART_INTEGER_COLUMNS


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def ddl(text: str) -> T.StructType:
    """Schema from a ``name type, ...`` list of simple column types."""
    fields = []
    for item in text.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


# Bronze: the six warehouse extracts, typed as declared and otherwise untouched.
BRONZE = {
    "crm_cust_info": ddl(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gender string, cst_create_date date"
    ),
    "crm_prd_info": ddl(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": ddl(
        "sls_order_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_loc_a101": ddl("cid string, cntry string"),
    "erp_cust_az12": ddl("cid string, bdate date, gen string"),
    "erp_px_cat_g1v2": ddl("id string, cat string, subcat string, maintenance string"),
}

# Load order of the bronze refresh: CRM first, then ERP.
BRONZE_ORDER = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_loc_a101", "erp_cust_az12", "erp_px_cat_g1v2",
)

# Silver: cleaned tables, each stamped with the load time of its run.
SILVER = {
    "crm_cust_info": ddl(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gender string, cst_create_date date, "
        "dwh_create_time timestamp_ntz"
    ),
    "crm_prd_info": ddl(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_time timestamp_ntz"
    ),
    "crm_sales_details": ddl(
        "sls_order_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
        "dwh_create_time timestamp_ntz"
    ),
    "erp_loc_a101": ddl("cid string, cntry string, dwh_create_time timestamp_ntz"),
    "erp_cust_az12": ddl("cid string, bdate date, gen string, dwh_create_time timestamp_ntz"),
    "erp_px_cat_g1v2": ddl(
        "id string, cat string, subcat string, maintenance string, dwh_create_time timestamp_ntz"
    ),
}

# Gold: the star schema.
GOLD = {
    "dim_customers": ddl(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_product": ddl(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost int, product_line string, start_date date"
    ),
    "fact_sales": ddl(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "ship_date date, due_date date, sales int, quantity int, price int"
    ),
}

# Healthcare extracts.
HOSPITAL_STAFFING = ddl(
    "year int, facility_number bigint, facility_name string, begin_date date, end_date date, "
    "county_name string, type_of_control string, hours_type string, productive_hours bigint, "
    "productive_hours_per_adjusted_patient_day double"
)

HEART_DATA = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in HEART_INTEGER_COLUMNS else T.StringType())
        for name in HEART_COLUMNS
    ]
)

PATIENT = ddl("patient_id string, age int, readmis string")

MEDICAL_SERVICES = ddl(
    "patient_id string, services string, overweight string, arthritis string, diabetes string, "
    "hyperlipidemia string, back_pain string, anxiety string, allergic_rhinitis string, "
    "reflux_esophagitis string, asthma string"
)

HEALTHCARE = {
    "hospital_staffing": HOSPITAL_STAFFING,
    "heart_data": HEART_DATA,
    "patient": PATIENT,
    "medical_services": MEDICAL_SERVICES,
}

# Later deliveries: changes of sales lines, and the next staffing report.
DELIVERIES = {
    "crm_sales_feed": ddl(
        "change_id bigint, arrived_at timestamp_ntz, cancelled boolean, sls_order_num string, sls_line_num int, "
        "sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
        "sls_sales int, sls_quantity int, sls_price int"
    ),
    "staffing_delivery": ddl(
        "facility_number bigint, facility_name string, county_name string, year int, hours_type string, "
        "productive_hours bigint, type_of_control string"
    ),
}

ALL_EXTRACTS = {**BRONZE, **HEALTHCARE, **DELIVERIES}
