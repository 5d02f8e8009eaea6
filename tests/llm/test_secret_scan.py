"""The secret scan on configuration, code and log lines that its training examples do not contain."""

from __future__ import annotations

import base64
import hashlib

import pytest

from tripmart.llm import secret_scan

# Every line and every credential here is made up for the test. {hex}, {mixed}, {short} and {letters}
# stand for values computed from the line's number. True marks lines whose value is a credential.
LINES = [
    ('export STRIPE_SECRET_KEY="{mixed}"', True),
    ("DB_PASSWORD={short}", True),
    ("  password: {short}", True),
    ("curl -H 'Authorization: Bearer {mixed}' https://billing.example.com/v1/invoices", True),
    ('"client_secret": "{hex}",', True),
    ("aws_secret_access_key = {mixed}", True),
    ("const apiKey = '{mixed}';", True),
    ("spring.datasource.password={short}", True),
    ('<add key="SmtpPassword" value="x" /> password="{short}"', True),
    ("redis-cli -a x --pass={letters}", True),
    ("auth_token: '{hex}'", True),
    ("mysql --user=root --password={short} shop", True),
    ("The new wifi password: {short} works since Monday.", True),
    ("webhook_secret='{letters}'", True),
    ("SLACK_TOKEN={mixed}", True),
    ("private_key_id: {hex}", False),
    ("commit {hex} (HEAD -> main, origin/main)", False),
    ("sha256sum of the archive: {hex}", False),
    ("Merge branch 'release' at {hex}", False),
    ('"integrity": "sha512-{mixed}"', False),
    ("docker pull registry.example.com/shop/frontend:build-20180704", False),
    ("password = getpass.getpass()", False),
    ("password = os.environ['DATABASE_PASSWORD']", False),
    ("token: string;", False),
    ("The key: always water tomatoes in the morning", False),
    ("secret = config.get('billing', 'secret')", False),
    ("password: changeme", False),
    ("api_key = your-api-key-here", False),
    ("see https://news.example.com/2018/07/04/city-council-approves-new-budget-2019", False),
    ("File /usr/lib/python3/dist-packages/requests/adapters.py, line 439", False),
    ("ETag: {hex}", False),
    ("self.token = token", False),
    ("password: ${{DATABASE_PASSWORD}}", False),
    ("at com.example.shop.checkout.PaymentServiceImpl2.authorize", False),
    ("request id 7d444840-9dc0-11d1-b245-5ffdce74fad2 finished", False),
    ("primary_key=True", False),
]
COPIES = 5


def _line(template: str, number: int) -> str:
    digest = hashlib.sha256(f"line {number}".encode())
    mixed = base64.b64encode(digest.digest(), b"xy").decode().rstrip("=")
    letters = "".join(c for c in base64.b64encode(digest.digest() * 2, b"xy").decode() if c.isalpha())
    return template.format(hex=digest.hexdigest()[:40], mixed=mixed[:36], short=mixed[:7] + "#" + mixed[8:11] + "!", letters=letters[:18])


def _prose(spark):
    sentence = "always water tomatoes before morning, said the city council about budget, database and billing of the request"
    return spark.createDataFrame([(0, f"{sentence}. {sentence}! {sentence}")], "doc_id long, text string")


def test_held_out_findings(spark):
    rows = [(i, _line(LINES[i % len(LINES)][0], i)) for i in range(COPIES * len(LINES))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    words = secret_scan.frequent_words(_prose(spark))
    forest = secret_scan.train_forest(secret_scan.example_findings(spark, words=words))
    texts = dict(rows)
    changed = {r.doc_id for r in secret_scan.redact_secrets(docs, forest, words=words).collect() if r.text != texts[r.doc_id]}
    secret = {i for i, _ in rows if LINES[i % len(LINES)][1]}
    wrong = sorted({LINES[i % len(LINES)][0] for i in changed ^ secret})
    precision, recall = len(changed & secret) / len(changed), len(changed & secret) / len(secret)
    assert precision >= 0.9 and recall >= 0.9, (precision, recall, wrong)


def test_dictionary_holds_frequent_whole_words(spark):
    docs = spark.createDataFrame(
        [("Garden garden, (GARDEN) été-garden garden_x gardens9",), ("river river abc abc abc abc",), (None,), ("",), ("Größe größe GRÖSSE größe.",)],
        "text string")
    assert secret_scan.frequent_words(docs) == {"garden", "größe"}
    assert secret_scan.frequent_words(docs.limit(0)) == frozenset()


def test_coverage_takes_the_longest_word():
    assert secret_scan.covered_share("gardenriverx9", {"gard", "garden", "river"}) == pytest.approx(11 / 13)
