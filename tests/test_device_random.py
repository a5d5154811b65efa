import json
import random
from collections import Counter

import device_model as M
from tarmac.operators import device as OD

# Pin text drawn from plain pins, case variants, blanks, empty tokens and characters whose
# upper case changes length (ß, ŉ, ﬁ) or that lie outside the basic plane.
PIECES = ["rc", "RC", "w1", "W1", "y1", "g", "c", "ob", "aux", "pek", " w1", "w1 ", "", "ß", "ŉ", "ﬁx", "é", "É",
          "Ꭰ", "😀", "𝔸b", "a-b", "Rс", "x" * 12]


def random_lines(seed, n):
    rng = random.Random(seed)
    lines = []
    for i in range(n):
        objects = []
        for _ in range(rng.randint(0, 5)):
            value = {}
            if rng.random() < 0.8:
                value["hvac_pins"] = ",".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9)))
            if rng.random() < 0.3:
                value["email"] = rng.choice(["", "a@example.com", "é@example.org"])
            objects.append({"value": value})
        # Made-up device ids; about a tenth of the lines escape non-ASCII text.
        text = json.dumps({"objects": objects}, ensure_ascii=rng.random() < 0.1)
        lines.append(f"{rng.randint(1, 40)},{text}")
    return lines


def test_random_pin_text_matches_model(spark):
    lines = random_lines(11, 3000)
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    for order in ("compat", "sorted"):
        got = Counter(tuple(r) for r in OD.wiring_records(df, order).collect())
        assert got == Counter(M.records(lines, order)), order
    legacy = Counter(r.config for r in OD.wiring_records(df, "legacy").collect())
    want = Counter()
    for _, values in M.valid_docs(lines):
        for v in values:
            if v["hvac_pins"] is not None and M.token_set(v["hvac_pins"]):
                want[M.legacy_label(M.token_set(v["hvac_pins"]))] += 1
    assert legacy == want
    hist = {r.config: r.cnt for r in OD.legacy_label_histogram(df).collect()}
    assert hist == dict(want)
