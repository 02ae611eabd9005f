"""Helpers for normalizing and quoting table and column names."""

import re


def table_file_name(table: str, extension: str = "csv") -> str:
    """`Order Details` is stored as `Order_Details.csv`."""
    if "/" in table:
        raise ValueError(f"A table name with a slash cannot name a file: {table!r}")
    return f"{table.replace(' ', '_')}.{extension}"


def snake_case(header: str) -> str:
    """`OrderID`, `Order ID` and `order_id` are one name; `E-mail Address` is `email_address`."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header.replace("-", ""))
    return "_".join(re.findall(r"[^\W_]+", spaced)).lower()


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
