"""Column layout of the admissions data at each layer."""

from __future__ import annotations

# Raw admissions: (raw column, typed column, how the text is typed).
# The raw column names are the snake_case headers of the raw file.
ADMISSION_SPEC: tuple[tuple[str, str, str], ...] = (
    ("name", "name", "text"),
    ("age", "age", "int"),
    ("gender", "gender", "text"),
    ("blood_type", "blood_type", "text"),
    ("medical_condition", "medical_condition", "text"),
    ("date_of_admission", "admission_date", "date"),
    ("doctor", "doctor", "text"),
    ("hospital", "hospital", "text"),
    ("insurance_provider", "insurance_provider", "text"),
    ("billing_amount", "billing_amount", "double"),
    ("room_number", "room_number", "int"),
    ("admission_type", "admission_type", "text"),
    ("discharge_date", "discharge_date", "date"),
    ("medication", "medication", "text"),
    ("test_results", "test_results", "text"),
)

RAW_COLUMNS: tuple[str, ...] = tuple(raw for raw, _, _ in ADMISSION_SPEC)
ATTRIBUTES: tuple[str, ...] = tuple(typed for _, typed, _ in ADMISSION_SPEC)
PARSED_COLUMNS: tuple[str, ...] = tuple(typed for _, typed, kind in ADMISSION_SPEC if kind != "text")

KEY = "patient_key"
NORMALIZED_NAME = "normalized_name"
START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"
BATCH = "batch_id"
VALIDITY: tuple[str, ...] = (START, END, CURRENT)
HISTORY_COLUMNS: tuple[str, ...] = (KEY, *ATTRIBUTES, *VALIDITY)

# End date of an open (current) version.
OPEN_END = "9999-12-31"

# Feed bookkeeping columns of later raw file drops.
SOURCE_FILE = "source_file"
ARRIVED_AT = "arrived_at"

# Names of the seven published summary tables.
GOLD_TABLES: tuple[str, ...] = (
    "patient_summary",
    "hospital_analytics",
    "condition_analytics",
    "insurance_analytics",
    "monthly_admission",
    "admission_type",
    "hospital_ranking",
)
