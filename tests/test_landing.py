"""Landed CSV and JSON files: validation, whole-file rejection, verbatim values."""

import datetime as dt
import os
from decimal import Decimal

from salesmart.plans import landed_history
from salesmart.plans.warehouse import Warehouse
from salesmart.sources import landing

HEADER = landing.SALES_HEADER
NOW = dt.datetime(2025, 12, 31, 12, 0, 0)


def write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


# Made-up sale lines for the tests.
GOOD = 'a1,2025-12-30 10:00:00.5,CUST_1,PROD_1," padded, ""quoted"" ",Toys,2,10.50,Cash,,21.00'
GOOD2 = "a2,2025-12-30 11:00:00,CUST_2,PROD_2,plain,Books,1,5.00,PayPal,Completed,5.00"


def test_sales_files_accepted_or_rejected_whole(spark, scratch):
    write(scratch, "sales/2025/12/31/ok.csv", "\n".join([HEADER, GOOD, GOOD2, GOOD2]) + "\n")
    write(scratch, "sales/2025/12/31/day_first.csv", "\n".join([HEADER, GOOD, GOOD2.replace("2025-12-30", "30/12/2025")]) + "\n")
    write(scratch, "sales/2025/12/31/short.csv", "\n".join([HEADER, GOOD, "a3,2025-12-30 10:00:00,C,P,n,c,1,1.00,Cash,Completed"]) + "\n")
    write(scratch, "sales/2025/12/31/word.csv", "\n".join([HEADER, GOOD.replace(",2,10.50,", ",two,10.50,")]) + "\n")
    write(scratch, "sales/2025/12/31/comma.csv", "\n".join([HEADER, GOOD.replace(",21.00", ',"21,00"')]) + "\n")
    write(scratch, "sales/2025/12/31/header.csv", "\n".join([HEADER.replace("status,total_amount", "total_amount,status"), GOOD2]) + "\n")
    write(scratch, "sales/2025/12/31/header last.csv", "\n".join([GOOD, GOOD2, HEADER]) + "\n")
    write(scratch, "sales/2025/12/31/blank line.csv", "\n".join([HEADER, GOOD, "", GOOD2]) + "\n")
    val = {r.file_name: (r.data_lines, r.bad_lines, r.accepted) for r in landing.validate_sales_files(spark, scratch).collect()}
    assert val == {
        "sales/2025/12/31/ok.csv": (3, 0, True),
        "sales/2025/12/31/day_first.csv": (2, 1, False),
        "sales/2025/12/31/short.csv": (2, 1, False),
        "sales/2025/12/31/word.csv": (1, 1, False),
        "sales/2025/12/31/comma.csv": (1, 1, False),
        "sales/2025/12/31/header.csv": (1, 1, False),
        "sales/2025/12/31/header last.csv": (2, 2, False),
        "sales/2025/12/31/blank line.csv": (3, 1, False),
    }
    result = landing.load_sales_files(spark, scratch, NOW)
    got = result.rows.collect()
    assert len(got) == 3
    first = [r for r in got if r.transaction_id == "a1"][0]
    assert first.product_name == ' padded, "quoted" '
    assert first.status is None and first.total_amount == Decimal("21.00") and first.created_at == NOW
    assert first.transaction_date == dt.datetime(2025, 12, 30, 10, 0, 0, 500000)
    assert sorted(r.file_name for r in result.rejected.collect()) == sorted(k for k, v in val.items() if not v[2])


# Made-up customer documents for the tests.
CUSTOMER = '{"customer_id": "CUST_1", "customer_name": "Na\\u00e7\\u00e3o", "email": "e", "phone": null, "city": "c", "state": "s", "country": "Brazil", "registration_date": "2024-01-02"}'
LITERAL = '{"customer_id": "CUST_2", "customer_name": "Nação", "city": "c", "extra": 1, "registration_date": null}'


def test_customer_files(spark, scratch):
    write(scratch, "customers/a.json", f"[\n  {CUSTOMER},\n  {LITERAL},\n  {CUSTOMER}\n]")
    write(scratch, "customers/cut.json", f"[\n  {CUSTOMER},\n  {{\"customer_id\": \"CU")
    write(scratch, "customers/date.json", f"[{CUSTOMER.replace('2024-01-02', '02/01/2024')}]")
    write(scratch, "customers/empty.json", "[]")
    write(scratch, "customers/scalars.json", "[1, 2]")
    write(scratch, "customers/text.json", f"[{CUSTOMER}] and more")
    write(scratch, "customers/two.json", f"[{CUSTOMER}]\n[{CUSTOMER}]")
    write(scratch, "customers/more keys.json", f'[{CUSTOMER}], "document": [{CUSTOMER}]')
    write(scratch, "customers/nothing.json", "")
    write(scratch, "customers/quotes.json", "[{'customer_id': 'CUST_3'}]")
    write(scratch, "customers/object.json", CUSTOMER)
    val = {r.file_name: tuple(r)[1:] for r in landing.validate_customer_files(spark, scratch).collect()}
    assert val == {
        "customers/a.json": (True, 3, 0, True),
        "customers/cut.json": (False, None, None, False),
        "customers/date.json": (True, 1, 1, False),
        "customers/empty.json": (True, 0, 0, True),
        "customers/scalars.json": (False, None, None, False),
        "customers/text.json": (False, None, None, False),
        "customers/two.json": (False, None, None, False),
        "customers/more keys.json": (False, None, None, False),
        "customers/nothing.json": (False, None, None, False),
        "customers/quotes.json": (False, None, None, False),
        "customers/object.json": (False, None, None, False),
    }
    rows = landing.load_customer_files(spark, scratch, NOW).rows.collect()
    assert len(rows) == 3
    names = sorted(r.customer_name for r in rows)
    assert names == ["Nação", "Nação", "Nação"]
    two = [r for r in rows if r.customer_id == "CUST_2"][0]
    assert two.phone is None and two.registration_date is None and two.created_at == NOW


def test_header_of_a_file_read_in_blocks(spark, scratch):
    write(scratch, "good.csv", "\n".join([HEADER, *[GOOD2] * 400]) + "\n")
    write(scratch, "late.csv", "\n".join([*[GOOD2] * 400, HEADER]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.file_name: (r.data_lines, r.bad_lines) for r in landing.validate_sales_files(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {"good.csv": (400, 0), "late.csv": (400, 400)}


def test_first_load_from_files(spark, scratch):
    """Arrival times come from the file names: the newer version of a sale and of a customer counts."""
    again = GOOD2.replace(",1,5.00,", ",3,5.00,")
    write(scratch, "s/sales/2025/12/30/transactions_a_1.csv", "\n".join([HEADER, again.replace("Completed,5.00", "Completed,15.00")]) + "\n")
    write(scratch, "s/sales/2025/12/29/transactions_b_9.csv", "\n".join([HEADER, GOOD2, GOOD.replace(",Cash,,", ",Cash,Pending,")]) + "\n")
    write(scratch, "s/sales/2025/12/31/transactions_c_1.csv", "\n".join([HEADER, GOOD2.replace("a2", "a9").replace("Books,1", "Books,x")]) + "\n")
    moved = LITERAL.replace('"state": "s"', '"state": "x"').replace('"city": "c"', '"city": "c", "state": "new"')
    write(scratch, "c/customers/2025/12/30/customers_api_1200_a_1.json", f"[{moved}]")
    write(scratch, "c/customers/2025/12/30/customers_api_0600_b_2.json", f"[{LITERAL}]")
    write(scratch, "c/customers/2025/12/30/customers_api_1800_c_3.json", "[")
    wh = Warehouse(spark, f"{scratch}/wh")
    got = {r.transaction_id: r for r in landed_history.load_landed_history(wh, f"{scratch}/s", f"{scratch}/c", NOW.date(), NOW).collect()}
    assert set(got) == {"a1", "a2"}
    assert (got["a2"].quantity, got["a2"].total_amount, got["a2"].customer_name, got["a2"].state) == (3, Decimal("15.00"), "Nação", "new")
    assert (got["a1"].customer_name, got["a1"].sale_date) == ("Customer CUST_1", dt.date(2025, 12, 30))
    assert sorted(tuple(r) for r in wh.read("raw.rejected_files").collect()) == [
        ("customers/2025/12/30/customers_api_1800_c_3.json", NOW), ("sales/2025/12/31/transactions_c_1.csv", NOW)]
