"""ingot: a PySpark library for cleaning, checking and modelling warehouse and healthcare extracts.

Raw CRM and ERP extracts are landed in a bronze layer, conformed into a silver layer and
published as a gold star schema; healthcare extracts (staffing report, cardiac admissions,
patients and services) get profiling, data-quality checks and cleaning jobs.

Layout:

* ``ingot.functions``  column rules (Column -> Column): code maps, date parsing, repairs.
* ``ingot.operators``  reusable DataFrame operators: cleaning, checks, profiling, keys, sketches.
* ``ingot.sources``    declared schemas, extract readers, constrained loads, versioned table store.
* ``ingot.plans``      the jobs: silver, gold, warehouse entry points, reports, healthcare.
* ``ingot.streaming``  incremental jobs: streaming silver sales, de-duplication, running totals, merges.
"""

__version__ = "0.1.0"
