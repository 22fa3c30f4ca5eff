"""Handwritten sample exports. All names, phone numbers and malformed values are synthetic."""

from tests.support import records

# Small enough to work out every result by hand.
SAMPLE_TABLES = {
    "sql_customers": records(
        "customer_id company_name country city",
        ("ACME", "Café  Acme", "France", None),
        ("BOLT", "Bolt Ltd", "UK", "Leeds"),
        ("NOCO", "No Country", None, None),
    ),
    "access_customers": records(
        "id company country_region city",
        ("1", "CAFE ACME", "USA", "Boise"),
        ("2.0", "Delta", "USA", None),
    ),
    "sql_employees": records(
        "employee_id first_name last_name country", (1, "Ana", "Ruiz", "Spain")
    ),
    "access_employees": records(
        "id first_name last_name country_region", ("1", "Zoë", "O'Neil-Park", "USA")
    ),
    "sql_orders": records(
        "order_id customer_id employee_id order_date shipped_date",
        (10, "ACME", 1, "2020-01-30", "2020-02-01"),
        (11, "NOCO", 1, "2020-01-31", None),
        (12, "GONE", 1, "2020-03-01", "2020-03-02"),
    ),
    "access_orders": records(
        "order_id customer_id employee_id order_date shipped_date",
        ("10", "1", "1", "1/2/2020", "2020-02-03"),
        ("11", "2", "01", "2020-02-02 17:00:00", "tbd"),
    ),
    "sql_order_details": records(
        "order_id product_id quantity unit_price discount",
        (10, 1, 2, "10", "0.5"),
        (10, 2, 1, "5", "0"),
        (11, 1, 3, "4", "0"),
        (12, 1, 1, "99", "0"),
    ),
    "access_order_details": records(
        "order_id quantity unit_price", ("10.0", "4", "2.50"), ("10", "x", "7.00")
    ),
}

# Edge-case rows to append to a generated dataset. Their IDs do not collide with the generated IDs.
EDGE_CASE_ROWS = {
    "sql_customers": records(
        "customer_id company_name country city region phone",
        ("", "Blank Id Stores", "NA", None, None, None),
        (" PAD ", "Padded Id Stores", " Oddland\r\n", "", "", "555-0100-1"),
        ("0900001", "Œuvre — “Þór” Straße", "Oddland", None, None, "(555) 01001"),
        ("900001", "Zzz Shared Id", "ODDLAND", None, "North", "1111111"),
        ("ODD001", "\u00a0\t", "Óddland", "Nameless", None, "555-0100-1"),
        ("ODD002", "Caf? Odd?ty", 'Odd "land", the', None, None, None),
        ("ODD003", "Йогурт Οδός 😀 Trading", " ", None, None, None),
    ),
    "access_customers": records(
        "id company country_region city state_province business_phone notes",
        (
            "9.00001E+5",
            'OEUVRE -- "THOR"  STRASSE',
            "Elsewhere",
            "Filler",
            "",
            None,
            'a "b",\\\r\nc\rd\n',
        ),
        ("900002", "Twice Carded A", "Oddland", None, None, "555 0100 2", '""'),
        ("0900002", "Twice Carded B", "Otherland", None, None, "5550100-2", "#"),
        ("9007199254740993", "CAFE\u0301 ODDÏTY", "Oddland", None, None, None, " NA "),
        (
            "9007199254740992",
            "Йогурт Οδός 😀 Tradeng",
            "Oddland",
            None,
            None,
            None,
            None,
        ),
        (" ", "No Id Stores", "Oddland", None, None, None, None),
        (None, None, None, None, None, None, None),
    ),
    "sql_employees": records(
        "employee_id first_name last_name reports_to",
        (900001, "a1b", "d’éon-ǽ", 900002),
        (900002, "Иван", "петров", 900003),
        (900003, "", "Nameless", 900001),
        (-900004, " Self ", 'Man"ager,\r\n😀 ', -900004),
        (9223372036854775807, "Last", "Id", 900003),
    ),
    "access_employees": records(
        "id first_name last_name",
        ("900001", "Zz", "Other"),
        ("900002.0", "ИВАН", "ПЕТРОВ"),
        ("9f", " ", " "),
    ),
    "sql_orders": records(
        "order_id customer_id employee_id order_date required_date shipped_date ship_country",
        (
            9000001,
            "0900001",
            900001,
            "2018-11-04 00:30:00.000001",
            "2018-11-05",
            "2018-11-04",
            "",
        ),
        (9000002, " PAD ", 900002, "2016-12-31 23:59:59", None, "2016-12-30", None),
        (9000003, "", 900001, "2031-01-01", None, None, None),
        (9000004, "ODD001", 900003, None, None, "2020-01-01", None),
        (
            -9000005,
            "900001",
            -900004,
            "2025-01-02 09:00:00",
            "2024-01-01",
            "2026-06-01",
            "Never Seen",
        ),
        (
            9223372036854775807,
            "ODD002",
            9223372036854775807,
            "2021-03-14 02:30:00",
            None,
            None,
            None,
        ),
        (9000007, "ODD003", 900002, "2022-05-05", None, None, None),
    ),
    "access_orders": records(
        "order_id customer_id employee_id order_date shipped_date shipping_fee",
        (
            "9000001",
            "900001",
            "900002",
            "\u00a04/11/2018T08:00:00\n",
            "12/25/2021",
            "1e14",
        ),
        ("9000001.0", "900001", "900002", "2018-11-04", None, "0.00005"),
        ("9000001.0", "900001", "900002", "2018-11-04", None, "0.00005"),
        (None, "900002", "9f", "2021-02-29", "29/02/2020", "-.5"),
        ("A7", "9007199254740993", "900001", "2022-2-3", "2022-02-03 23:59:59", "NaN"),
        ("9000004", "", None, None, None, None),
    ),
    "sql_order_details": records(
        "order_id product_id unit_price quantity discount",
        (9000001, 1, "0.0001", 5, "0.3333"),
        (9000002, 990000, "99999999.9999", -3, None),
        (9000007, 1, None, None, "1"),
        (9000008, 1, "7", 2, "0"),
    ),
    "access_order_details": records(
        "order_id unit_price quantity",
        ("9.000001e6", "0.00005", "+5."),
        ("", "3", "1"),
        (" A7 ", "0.0001", "0.0001"),
    ),
    "sql_order_updates": records(
        "update_id order_id changed_at exported_at is_deleted customer_id employee_id order_date",
        (9000001, 9000002, "2025-04-01", "2025-04-02", True, None, None, None),
        (
            9000003,
            9000008,
            "2025-04-01",
            "2025-04-02 00:00:00.000001",
            False,
            "ODD003",
            900001,
            "2030-01-01",
        ),
        (9000002, 9000008, "2025-04-01", "2025-04-03", True, None, None, None),
        (9000004, 9000007, "2025-04-01", "2025-04-01", False, "ODD003", 900001, None),
    ),
    "source_catalog": records(
        "source_system table_name table_type held_in",
        ("sql", "Products?", "BASE TABLE", "sql_employees"),
        ("sql", "../Outside", "BASE TABLE", "match_reviews"),
        ("other", "Ignored", "BASE TABLE", "sql_orders"),
    ),
}
