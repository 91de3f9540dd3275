"""Column roles of the landed point-of-sale export.

The export has 30 text columns.  Every job below picks its columns from
these lists rather than guessing from names, so a single unparsable cell
can never move a column out of its role.
"""

# The 30 source columns of a landed transaction, in export order.
SOURCE_COLUMNS = [
    "Transaction_ID", "Customer_ID", "Name", "Email", "Phone", "Address",
    "City", "State", "Zipcode", "Country", "Age", "Gender", "Income",
    "Customer_Segment", "Date", "Year", "Month", "Time", "Total_Purchases",
    "Amount", "Total_Amount", "Product_Category", "Product_Brand",
    "Product_Type", "Feedback", "Shipping_Method", "Payment_Method",
    "Order_Status", "Ratings", "products",
]

# Measures: cleaned to non-negative doubles.
NUMERIC_COLUMNS = ["Age", "Year", "Total_Purchases", "Amount", "Total_Amount", "Ratings"]

# Identifiers exported as numbers: cleaned to plain digit strings.
ID_COLUMNS = ["Transaction_ID", "Customer_ID", "Zipcode"]

# Measures that must never be zero.
NONZERO_COLUMNS = ["Total_Purchases", "Amount", "Total_Amount"]

DATE_COLUMN = "Date"
TIME_COLUMN = "Time"
PHONE_COLUMN = "Phone"
TEMPORAL_COLUMNS = [DATE_COLUMN, TIME_COLUMN]

# Free text: everything that is not a date, time, phone, id or measure.
TEXT_COLUMNS = [
    c for c in SOURCE_COLUMNS
    if c not in NUMERIC_COLUMNS + ID_COLUMNS + TEMPORAL_COLUMNS + [PHONE_COLUMN]
]

# Categorical for profiling: every column that is not a measure.
CATEGORICAL_COLUMNS = [c for c in SOURCE_COLUMNS if c not in NUMERIC_COLUMNS]

# Columns whose cleaning can fail, in the order their messages are reported.
VALIDATED_COLUMNS = [DATE_COLUMN, TIME_COLUMN] + [
    c for c in SOURCE_COLUMNS if c in ID_COLUMNS or c in NUMERIC_COLUMNS
]

CUSTOMER_ATTRIBUTES = [
    "Name", "Email", "Phone", "Address", "City", "State", "Zipcode",
    "Country", "Age", "Gender", "Income", "Customer_Segment",
]

ROW_ID = "row_id"
