"""Strict payload decoding: valid rows, rejects, and the split between them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from blendstream.operators.decode import decode_purchases, purchase_rejects
from tests.helpers import messages

GOOD = ('{"transaction_time": "2026-03-02 09:00:01.123456", "transaction_id": "4008595198762798601", '
        '"product_id": "GB03", "price": 4.99, "quantity": 1, "is_member": false, "member_discount": 0.0, '
        '"add_supplements": true, "supplement_price": 1.99, "total_purchase": 6.98}')
NO_FRACTION = GOOD.replace("09:00:01.123456", "09:00:02")
EXTRA_FIELD = GOOD[:-1] + ', "note": "made-up free text for the test"}'
OPTIONAL_MISSING = ('{"transaction_time": "2026-03-02 09:00:03", "transaction_id": "7", "product_id": "FC01", '
                    '"price": 5, "quantity": 2, "total_purchase": 10.00, "is_member": null}')
# Deliberately broken payloads, made up for the test.
BARE_STRING = '"unreadable payload"'
ARRAY = "[" + GOOD + "]"
TRUNCATED = GOOD[:80]
TRAILING = GOOD + " {}"
NUMBER_ID = GOOD.replace('"product_id": "GB03"', '"product_id": 3')
STRING_QTY = GOOD.replace('"quantity": 1', '"quantity": "1"')
FRACTIONAL_QTY = GOOD.replace('"quantity": 1', '"quantity": 1.5')
BAD_TIME = GOOD.replace("2026-03-02 09:00:01.123456", "2026-03-02T09:00:01")
NOT_UTF8 = GOOD.encode("utf-16")
NULL_PRODUCT = GOOD.replace('"product_id": "GB03"', '"product_id": null')


def test_valid_and_rejected_split(spark):
    payloads = [GOOD, NO_FRACTION, EXTRA_FIELD, OPTIONAL_MISSING, BARE_STRING, ARRAY, TRUNCATED, TRAILING,
                NUMBER_ID, STRING_QTY, FRACTIONAL_QTY, BAD_TIME, NOT_UTF8, NULL_PRODUCT, None, ""]
    msgs = messages(spark, payloads)
    good = {r["offset"]: r for r in decode_purchases(msgs).collect()}
    bad = {r["offset"] for r in purchase_rejects(msgs).collect()}
    assert set(good) == {0, 1, 2, 3}
    assert bad == set(range(4, len(payloads)))
    first = good[0]
    assert first["transaction_id"] == "4008595198762798601"
    assert first["transaction_time"] == dt.datetime(2026, 3, 2, 9, 0, 1, 123456)
    assert first["price"] == Decimal("4.99") and first["total_purchase"] == Decimal("6.98")
    assert good[1]["transaction_time"] == dt.datetime(2026, 3, 2, 9, 0, 2)
    assert good[3]["is_member"] is None and good[3]["supplement_price"] is None
    assert good[3]["price"] == Decimal("5.00")


def test_repeated_messages_count_once(spark):
    msgs = messages(spark, [GOOD, NO_FRACTION])
    doubled = msgs.unionByName(msgs)
    assert decode_purchases(doubled).count() == 2
    rejected = messages(spark, [BARE_STRING])
    assert purchase_rejects(rejected.unionByName(rejected)).count() == 1


def test_identical_payloads_at_different_offsets_both_count(spark):
    msgs = messages(spark, [GOOD, GOOD])
    assert decode_purchases(msgs).count() == 2


def test_only_one_whole_json_object_is_accepted(spark):
    """The broken payloads are made up for this test."""
    good = ('{"transaction_time": "2026-03-02 10:00:00", "transaction_id": "1", "product_id": "P", "price": 1, '
            '"quantity": 1, "total_purchase": 1}')
    accepted = [good, "\n" + good, "\t" + good, f" \r\n{good}\n "]
    rejected = [good + "] junk", good + ", 1", good + "," + good, good + " junk", f"[{good}]", "\x0b" + good, "{", ""]
    found = decode_purchases(messages(spark, accepted + rejected)).collect()
    assert sorted(r["offset"] for r in found) == list(range(len(accepted)))
