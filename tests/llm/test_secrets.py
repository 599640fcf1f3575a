"""Secret scans.  All credentials here are made up for the tests."""

from __future__ import annotations

import random
import string
from hashlib import sha256

from blotter.llm import queries, secrets

NOVELTY = secrets.Novelty()
CODE = 'def connect(host, user):\n    client = Client(host, timeout=30, {} = "{}")\n    return client.open()\n'


def _spans(text):
    return [(kind, text[start:end]) for start, end, kind in secrets.secret_spans(text, NOVELTY)]


def test_known_forms_and_their_limits():
    assert _spans('Password="abcdefghijkl"') == [("assign", 'Password="abcdefghijkl')]
    assert _spans("password = abcdefghijk") == []
    assert _spans("API_KEY: a.b-c/d+e_f=g apikey=short") == [("assign", "API_KEY: a.b-c/d+e_f=g")]
    # The short value uses up the second word; the Kelvin sign is no letter k.
    assert _spans("token=secret:abcdefghijklm toKen=abcdefghijklm") == []
    assert _spans("AKIA" + "Z" * 14 + " AKIA" + "Z" * 13) == [("access", "AKIA" + "Z" * 14)]
    assert _spans("é 0123456789abcdef 0123456789abcde") == [("hex", "0123456789abcdef")]
    both = "token=0123456789abcdef"
    assert _spans(both) == [("assign", both), ("hex", "0123456789abcdef")]


def test_random_strings_are_novel_and_names_are_not():
    rng = random.Random(4)
    for _ in range(50):
        value = "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60)))
        value = f"aB{value}"
        assert _spans(CODE.format("credential", value)) == [("novel", value)]
        assert _spans(f"bearer {value}, bearer {value}") == [("novel", value)] * 2
        assert _spans(CODE.format("colour", value)) == []
    for name in ("userAccessTokenProvider", "refresh_token_lifetime_2", "passwordResetRequestHandler", "x" * 30 + "1"):
        assert _spans(CODE.format("credential", name)) == []


def test_long_texts_are_searched_whole():
    value = "q7Zp" * 2 + "Xw9LmT4vKc2RbN8s"
    text = "word " * 200_000 + f"credential {value}"
    assert _spans(text) == [("novel", value)]
    assert len(_spans("credential q7ZpXw9LmT4vKc2RbN8s " * 300)) == 300


def test_table_of_documents(spark, tmp_path):
    texts = [None, "", "é token = 'abcdefghijkl' 0123456789abcdef", "bearer q7ZpXw9LmT4vKc2RbN8s", "AKIA" + "Q" * 16]
    rows = [(i, text, "taken") for i, text in enumerate(texts + texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    digest = lambda spans: sha256(spans.encode()).hexdigest()
    expected = [
        (0, 0, 0, digest(""), ""),
        (0, 0, 0, digest(""), ""),
        (1, 0, 1, digest("assign:2:23,hex:25:41"), "assign:2:23,hex:25:41"),
        (0, 0, 0, digest(""), "novel:7:27"),
        (0, 1, 0, digest("access:0:20"), "access:0:20"),
    ]
    assert found == dict(enumerate(expected + expected))
    assert secrets.with_secrets(df.limit(0)).count() == 0
