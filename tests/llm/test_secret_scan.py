import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

from atalaya.llm.jobs import secret_report
from atalaya.llm.secret_scan import ALLOW_LIST, SecretRules, find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts

# All credentials in this file are fake.
HIGH_ENTROPY_KEY = "q7Zp2LxV9mKd4RtY8wNc3HbF"
SAMPLE_TEXTS = [
    f"😀é PassWord' = \"hunter22\" AKIA{'Q7' * 8} 😀 {'0a' * 12} {HIGH_ENTROPY_KEY}",
    f"token=token: abcdefgh api_key:abc APIKEY  =  abcdef AKIA{'Q' * 15} {'a' * 23} toKen=aaaaaa",
    "secret=9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    "A" * 3000 + HIGH_ENTROPY_KEY + "A" * 3000,
    " token=abcdef" * 700,
    *(
        "z" * prefix_length + HIGH_ENTROPY_KEY[:17] + "zzz"
        for prefix_length in range(490, 520)
    ),
    HIGH_ENTROPY_KEY * 200_000,
]
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def plain_spans(text, allow_list=ALLOW_LIST):
    def is_high_entropy_secret(candidate, min_bits):
        allowed = any(
            re.search(pattern.replace(r"\z", r"\Z"), candidate)
            for pattern in allow_list
        )
        return not allowed and any(
            entropy(candidate[i : i + 20]) >= min_bits - 1e-9
            for i in range(len(candidate) - 19)
        )

    rules = {
        "assign": (
            f"(?ai){SECRET_ASSIGNMENT_PATTERN}",
            lambda match: len(match[2]) >= 6,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
        "entropy_hex": (
            "[0-9a-fA-F]{20,}",
            lambda match: is_high_entropy_secret(match[0], 3),
        ),
        "entropy_base64": (
            "[A-Za-z0-9+/_-]{20,}",
            lambda match: is_high_entropy_secret(match[0], 4),
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_secret) in rules.items()
        for m in re.finditer(pattern, text or "")
        if is_secret(m)
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts, rules=SecretRules()):
    docs_df = documents(spark, [(None, text) for text in texts])
    return [
        list(map(tuple, row.spans)) for row in find_secrets(docs_df, rules).collect()
    ]


def test_spans_match_brute_force_sliding_window_scan(spark):
    rng = random.Random(0)
    alphabets = [string.hexdigits[:size] for size in range(6, 14)] + [
        string.printable[:size] for size in range(20, 64)
    ]
    random_strings = [
        "".join(rng.choices(alphabet, k=rng.randint(19, 45)))
        for alphabet in alphabets * 6
    ]
    texts = [*EDGE_CASE_TEXTS, *SAMPLE_TEXTS, *SAMPLE_TEXTS, *random_strings]
    actual = collect_secret_spans(spark, texts)
    assert actual == list(map(plain_spans, texts))
    assert actual[texts.index(SAMPLE_TEXTS[3])] == [("entropy_base64", 0, 6024)]


def test_allow_list_suppresses_false_positives_but_not_known_patterns(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-4266f4174c00",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/v2/quickly-jumping/fox_with_zebras",
        "31415926535897932384626",
        f"sha512-{HIGH_ENTROPY_KEY}",
        f"{HIGH_ENTROPY_KEY}EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, non_secrets[1:], SecretRules(allow_list=())))
    assert collect_secret_spans(spark, [*non_secrets, "password=placeholder"]) == [
        []
    ] * len(non_secrets) + [[("assign", 0, 20)]]
    assert collect_secret_spans(spark, []) == []


def test_report_matches_reference_on_sample_data(spark, sample_data):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_data)):
        spans = plain_spans(text)
        pattern_spans = [span for span in spans if not span[0].startswith("entropy")]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(pattern_spans).encode()).hexdigest(),
                format_spans(spans),
            )
        )
    assert sorted(secret_report(spark, sample_data).collect()) == expected
