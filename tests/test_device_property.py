import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import device_model as M
from tarmac.operators import device as OD

# Made-up wiring documents: leaves of every JSON type, odd shapes of objects and value.
SCALAR = st.one_of(
    st.none(), st.booleans(), st.integers(-(10**20), 10**20), st.floats(allow_nan=False, allow_infinity=False),
    st.text(alphabet=st.sampled_from(list('rcwyg1, "\\é日')), max_size=10),
)
PINS = st.one_of(st.text(alphabet=st.sampled_from(list("rcwyg12, ")), max_size=14), SCALAR)
STRING_PINS = st.text(alphabet=st.sampled_from(list("rcwyg12, ")), max_size=14)
GOOD_VALUE = st.fixed_dictionaries({}, optional={"hvac_pins": STRING_PINS, "email": STRING_PINS, "mode": SCALAR})
ANY_VALUE = st.fixed_dictionaries({}, optional={"hvac_pins": PINS, "email": PINS, "postal_code": PINS, "mode": SCALAR})
VALUE = st.one_of(GOOD_VALUE, GOOD_VALUE, ANY_VALUE, SCALAR, st.lists(SCALAR, max_size=2))
ELEMENT = st.one_of(
    st.fixed_dictionaries({"value": GOOD_VALUE}, optional={"id": SCALAR}),
    st.fixed_dictionaries({"value": VALUE}, optional={"id": SCALAR}),
    st.fixed_dictionaries({}),
    SCALAR,
)
OBJECTS = st.one_of(st.lists(st.fixed_dictionaries({"value": GOOD_VALUE}), max_size=4), st.lists(ELEMENT, max_size=4), SCALAR)
DOC = st.fixed_dictionaries({"objects": OBJECTS}, optional={"x": SCALAR})


@st.composite
def lines(draw):
    doc = draw(DOC)
    text = json.dumps(
        doc,
        ensure_ascii=draw(st.booleans()),
        separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])),
    )
    tail = draw(st.sampled_from(["", "", "", "", "", " ", "  ", " x", "{}", ",1", "]"]))
    if draw(st.integers(0, 9)) == 0 and '"x"' in text:
        text = '{"x":1,' + text[1:]
    marker = "" if "hvac_pins" in text else ' , "note": "hvac_pins"'
    if marker and text.endswith("}"):
        text = text[:-1] + (marker if text != "{}" else marker.lstrip(" ,")) + "}"
    return f"{draw(st.integers(1, 30))},{draw(st.sampled_from(['', ' ']))}{text}{tail}"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(batch=st.lists(lines(), min_size=1, max_size=80))
def test_random_documents_match_model(spark, batch):
    df = spark.createDataFrame([(x,) for x in batch], "value string")
    got = Counter((r.value, r.valid) for r in OD.classify_lines(df).collect())
    want = Counter((x, M.parse(x) is not None) for x in M.marker_lines(batch))
    assert got == want
    assert Counter(tuple(r) for r in OD.wiring_records(df).collect()) == Counter(M.records(batch))
