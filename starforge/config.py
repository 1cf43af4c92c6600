"""Business constants of the retail sales star, gathered in one configurable object.

The label values are output data (they appear in the published tables), so they default
to the warehouse's established Spanish labels and can be replaced per run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType

# Text values that the landing exports use for "no value". A field equal to one of them
# (exactly, case-sensitive, untrimmed) is read as null.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The eight source fields every landing export must carry, in their canonical order.
SOURCE_COLUMNS: tuple[str, ...] = (
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
)

# Landing field -> staged column name.
STAGED_NAMES: dict[str, str] = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

QUANTITY_TYPE = DecimalType(12, 3)
PRICE_TYPE = DecimalType(14, 4)
# quantity * unit_price keeps every digit: precision 12 + 14 + 1, scale 3 + 4.
AMOUNT_TYPE = DecimalType(27, 7)
MONEY_TYPE = DecimalType(38, 2)

# Default country -> region mapping, used when no lookup table is supplied. Matching is exact.
DEFAULT_COUNTRY_REGIONS: dict[str, str] = {
    "Austria": "Europa Occidental",
    "Belgium": "Europa Occidental",
    "Cyprus": "Europa Occidental",
    "Denmark": "Europa Occidental",
    "Finland": "Europa Occidental",
    "France": "Europa Occidental",
    "Germany": "Europa Occidental",
    "Iceland": "Europa Occidental",
    "Italy": "Europa Occidental",
    "Malta": "Europa Occidental",
    "Netherlands": "Europa Occidental",
    "Norway": "Europa Occidental",
    "Portugal": "Europa Occidental",
    "Spain": "Europa Occidental",
    "Sweden": "Europa Occidental",
    "Switzerland": "Europa Occidental",
    "United Kingdom": "Europa Occidental",
    "Czech Republic": "Europa del Este",
    "EIRE": "Europa del Este",
    "Lithuania": "Europa del Este",
    "Poland": "Europa del Este",
    "Canada": "América del Norte",
    "USA": "América del Norte",
    "Brazil": "América del Sur",
    "Australia": "Asia-Pacífico",
    "Hong Kong": "Asia-Pacífico",
    "Japan": "Asia-Pacífico",
    "Singapore": "Asia-Pacífico",
    "Bahrain": "Medio Oriente",
    "Israel": "Medio Oriente",
    "Lebanon": "Medio Oriente",
    "Saudi Arabia": "Medio Oriente",
    "United Arab Emirates": "Medio Oriente",
}

# Day parts as (first hour, label); each runs up to the next one's first hour.
DAY_PARTS: tuple[tuple[int, str], ...] = (
    (0, "Madrugada"),
    (6, "Mañana"),
    (12, "Tarde"),
    (18, "Noche"),
)

# Star tables in publishing order, with the labels the row-count check reports them under.
STAR_TABLES: tuple[str, ...] = ("dim_date", "dim_time", "dim_product", "dim_customer", "fact_sales")
TABLE_LABELS: dict[str, str] = {
    "dim_date": "DIM_FECHA",
    "dim_time": "DIM_HORA",
    "dim_product": "DIM_PRODUCTO",
    "dim_customer": "DIM_CLIENTE",
    "fact_sales": "FACT_VENTAS",
}


@dataclass(frozen=True)
class StarConfig:
    """Parameters of one star build; the defaults describe the retail sales warehouse."""

    null_tokens: tuple[str, ...] = NULL_TOKENS
    unknown_customer_id: int = 0
    unknown_customer_type: str = "Desconocido"
    registered_customer_type: str = "Registrado"
    cancel_prefix: str = "C"
    missing_description: str = "SIN DESCRIPCIÓN"
    default_region: str = "Otra Región"
    day_parts: tuple[tuple[int, str], ...] = DAY_PARTS
    country_regions: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_COUNTRY_REGIONS))


DEFAULT_CONFIG = StarConfig()
