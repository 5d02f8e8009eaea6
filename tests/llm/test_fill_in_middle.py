"""Fill-in-the-middle texts against a plain statement of the three forms, and their exact round trip."""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.fill_in_middle import _rearranged, _restored, fill_in_middle, restore_texts


def _expected(doc_id, text, percent=100):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    digits = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=400, deadline=None)
@given(st.integers(0, 10**6), st.text(alphabet="ab<PSM>\n\r é日𝒳", max_size=40))
def test_outputs_and_round_trip(doc_id, text):
    *rest, output = _rearranged(doc_id, text.encode(), 7, 100, 50)
    assert (*rest, output.decode()) == _expected(doc_id, text)
    assert _restored(output, rest[1]).decode() == text


def test_whole_table_with_odd_rows(spark):
    texts = ["", None, "\n", "\n\n\n", "one line", "one\ntwo\nthree", "ends in a mark\n<", "has <M> inside\nof it", "é\n日本\n𝒳" * 3, "long line\n" * 50_000]
    rows = [(i, text, "clash") for i in range(6) for text in texts]
    docs = spark.createDataFrame(rows, "doc_id int, text string, output string")
    found = restore_texts(fill_in_middle(docs)).collect()
    assert [tuple(r) for r in found] == [(i, *_expected(i, text or ""), text or "") for i, text, _ in rows]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb' AS text")
    forms = [r.form for r in fill_in_middle(docs, percent=30).collect()]
    assert forms == [_expected(i, "a\nb", 30)[1] for i in range(2000)]


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert restore_texts(fill_in_middle(empty)).collect() == []
    row = restore_texts(fill_in_middle(spark.createDataFrame([(None, "a\nb\nc")], "doc_id long, text string"))).first()
    assert row.restored == "a\nb\nc" and row.doc_id is None
