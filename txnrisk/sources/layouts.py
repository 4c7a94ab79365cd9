"""Table definitions: columns in CSV order, data types and constraints."""

from __future__ import annotations

import json
from dataclasses import dataclass

from txnrisk.functions.csv_text import VALUE_PATTERNS


@dataclass(frozen=True)
class FieldSpec:
    """A column definition. ``kind`` is a Spark type name, or ``uuid`` for a UUID-formatted string."""

    name: str
    kind: str = "string"
    max_length: int | None = None
    required: bool = False

    def __post_init__(self) -> None:
        if self.kind != "string" and self.kind not in VALUE_PATTERNS:
            raise ValueError(f"column {self.name} has the unknown kind {self.kind!r}")

    @property
    def spark_type(self) -> str:
        return "string" if self.kind == "uuid" else self.kind


@dataclass(frozen=True)
class TableLayout:
    """A table definition, with fields in the column order of the delivered CSV file."""

    name: str
    fields: tuple[FieldSpec, ...]
    key: str | None = None

    def __post_init__(self) -> None:
        if self.key is not None and self.key not in self.required:
            raise ValueError(
                f"the key {self.key} of {self.name} must be a required column"
            )

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def columns(self) -> list[str]:
        """Column names in storage order, with the primary key first."""
        return sorted(
            (field.name for field in self.fields), key=lambda name: name != self.key
        )

    @property
    def schema(self) -> str:
        types = {field.name: field.spark_type for field in self.fields}
        return ", ".join(f"{name} {types[name]}" for name in self.columns)


TRANSACTIONS = TableLayout(
    "transactions",
    (
        FieldSpec("currency", max_length=3, required=True),
        FieldSpec("amount", "bigint", required=True),
        FieldSpec("state", max_length=25, required=True),
        FieldSpec("created_date", "timestamp_ntz", required=True),
        FieldSpec("merchant_category", max_length=100),
        FieldSpec("merchant_country", max_length=3),
        FieldSpec("entry_method", max_length=4, required=True),
        FieldSpec("user_id", "uuid", required=True),
        FieldSpec("type", max_length=20, required=True),
        FieldSpec("source", max_length=20, required=True),
        FieldSpec("id", "uuid", required=True),
        FieldSpec("amount_usd", "bigint", required=True),
    ),
    key="id",
)
USERS = TableLayout(
    "users",
    (
        FieldSpec("id", "uuid", required=True),
        FieldSpec("has_email", "boolean", required=True),
        FieldSpec("phone_country", max_length=300),
        FieldSpec("is_fraudster", "boolean", required=True),
        FieldSpec("terms_version", "date"),
        FieldSpec("created_date", "timestamp_ntz", required=True),
        FieldSpec("state", max_length=25, required=True),
        FieldSpec("country", max_length=2),
        FieldSpec("birth_year", "int"),
        FieldSpec("kyc", max_length=20),
        FieldSpec("failed_sign_in_attempts", "int"),
    ),
    key="id",
)
FRAUDSTERS = TableLayout(
    "fraudsters", (FieldSpec("user_id", "uuid", required=True),), key="user_id"
)
CURRENCY_DETAILS = TableLayout(
    "currency_details",
    (
        FieldSpec("ccy", max_length=10, required=True),
        FieldSpec("exponent", "int"),
        FieldSpec("is_crypto", "boolean", required=True),
    ),
    key="ccy",
)
COUNTRIES = TableLayout(
    "countries",
    (
        FieldSpec("code", max_length=2),
        FieldSpec("name", max_length=80),
        FieldSpec("code3", max_length=3),
        FieldSpec("numcode", "int"),
        FieldSpec("phonecode", "int"),
    ),
)
LAYOUTS = (TRANSACTIONS, USERS, FRAUDSTERS, CURRENCY_DETAILS, COUNTRIES)


def layouts_from_json(text: str) -> tuple[TableLayout, ...]:
    """Parse custom layouts from a JSON array of objects with the attributes of ``TableLayout`` and ``FieldSpec``."""
    return tuple(
        TableLayout(
            table["name"],
            tuple(FieldSpec(**field) for field in table["fields"]),
            table.get("key"),
        )
        for table in json.loads(text)
    )
