"""The sales warehouse's validation rule catalogue and table names.

Rules per extracted table, as rule kind -> columns (see
``larder.operators.quality`` for what each kind tests and the reason it
writes).  Tables without an entry pass whole.
"""

from __future__ import annotations

VALIDATION_RULES = {
    "ORDER_HEADER": {"PK": ["ORDER_NUMBER"], "NotNull": ["RETAILER_NAME"], "DATE": ["ORDER_DATE"]},
    "PRODUCT": {"PK": ["PRODUCT_NUMBER"], "DATE": ["INTRODUCTION_DATE", "DISCONTINUED_DATE"]},
    "ORDER_DETAILS": {
        "PK": ["ORDER_DETAIL_CODE"],
        "FK": ["ORDER_NUMBER"],
        "NotNullOrZeroOrNegative": ["QUANTITY", "UNIT_COST", "UNIT_PRICE", "UNIT_SALE_PRICE"],
    },
    "RETURNED_ITEM": {"PK": ["RETURN_CODE"], "FK": ["ORDER_DETAIL_CODE"]},
    "INVENTORY_LEVELS": {"FK": ["PRODUCT_NUMBER"], "NotNull": ["INVENTORY_YEAR"]},
}

VALIDATED_TABLES = ("order_header", "order_details", "product", "returned_item", "inventory_levels")
LOOKUP_TABLES = ("retailer", "warehouse", "product_name_lookup", "country", "order_method", "return_reason")


def rules_for(table: str) -> dict:
    return VALIDATION_RULES.get(table.upper(), {})
