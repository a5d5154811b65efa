"""Column expressions for thermostat log lines of the form ``<device id>,<JSON object>``.

A document is valid when the text after the first comma is exactly one JSON
object (blanks around it allowed, no repeated key in any object, nothing after
it) whose ``objects`` member is an array of objects, each holding an object
``value`` in which every present ``hvac_pins``, ``email`` and ``postal_code`` is
a JSON string. Everything here is built from Spark's own JSON and variant
functions, so parsing and checking run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wiring field; lines that do not mention it are not wiring lines.
MARKER = "hvac_pins"

# The three string leaves read from every objects[*].value.
LEAVES = ("hvac_pins", "email", "postal_code")

# Typed form of one objects[*].value.
VALUE_TYPE = "struct<hvac_pins: string, email: string, postal_code: string>"

# Sets of up to this many distinct pins keep first-seen order in their label.
FIRST_SEEN_LIMIT = 4

_BLANK = "[ \\t\\n\\r]*"
# Text a payload would need to contain to fake the sentinel tail of the check below.
_SENTINEL_TAIL = f"null{_BLANK},{_BLANK}true{_BLANK}\\]"


def has_marker(line: Column, marker: str = MARKER) -> Column:
    """True when the raw line contains ``marker`` anywhere, case-sensitively."""
    return line.contains(marker)


def device_id(line: Column) -> Column:
    """Text before the first comma; the whole line when it has no comma."""
    return F.substring_index(line, ",", 1)


def payload(line: Column) -> Column:
    """Text after the first comma, later commas kept; NULL when there is no comma.

    Found with a plain byte search rather than a regular-expression split, so
    long lines are not copied into intermediate strings and arrays.
    """
    comma = F.instr(line, ",")
    return F.when(comma > 0, F.substr(line, comma + 1, F.length(line)))


def wrapped_parse(text: Column) -> Column:
    """Parse ``[<text>,null,true]`` into a variant, or NULL when that is not JSON.

    Spark's parser stops at the end of the first value and ignores what follows,
    so a bare parse would accept ``{..} junk``. Wrapping the text as the first
    item of an array with a known tail turns any trailing text into either a
    syntax error or a wrong tail, which ``single_value`` detects. Repeated keys
    fail the parse, as required.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null,true]")))


def _item(arr: Column, i: int) -> Column:
    return F.try_variant_get(arr, f"$[{i}]", "variant")


def single_value(text: Column, wrapped: Column) -> Column:
    """The JSON value that makes up the whole of ``text``, as a variant, else NULL.

    ``wrapped`` is ``wrapped_parse(text)``. The wrapped array must be exactly
    ``[value, null, true]``. The text could only fake that tail by closing the
    array itself and containing ``null, true]``; for such rare texts a second
    parse with a different tail decides, since a genuine single value passes
    both and an early close cannot end in both tails.
    """
    tail_ok = (
        (F.to_json(_item(wrapped, 1)) == "null")
        & (F.to_json(_item(wrapped, 2)) == "true")
        & _item(wrapped, 3).isNull()
    )
    second = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",false]")))
    second_ok = (F.to_json(_item(second, 1)) == "false") & _item(second, 2).isNull()
    unambiguous = F.when(text.rlike(_SENTINEL_TAIL), second_ok).otherwise(F.lit(True))
    return F.when(F.coalesce(tail_ok, F.lit(False)) & F.coalesce(unambiguous, F.lit(False)), _item(wrapped, 0))


def objects_array(document: Column) -> Column:
    """``objects`` of a JSON object as an array of variants; NULL unless the root is an object
    whose ``objects`` is an array."""
    return F.try_variant_get(document, "$.objects", "array<variant>")


def _leaf_is_string_or_absent(element: Column, leaf: str) -> Column:
    leaf_value = F.try_variant_get(element, f"$.value.{leaf}", "variant")
    return leaf_value.isNull() | (F.schema_of_variant(leaf_value) == "STRING")


def element_is_valid(element: Column) -> Column:
    """An ``objects`` element is an object whose ``value`` is an object with string leaves."""
    value_is_object = F.try_variant_get(element, "$.value", "struct<>").isNotNull()
    check = value_is_object
    for leaf in LEAVES:
        check = check & _leaf_is_string_or_absent(element, leaf)
    return check


def elements_are_valid(elements: Column) -> Column:
    """True when ``elements`` is an array and every element passes ``element_is_valid``; never NULL."""
    return elements.isNotNull() & F.coalesce(F.forall(elements, element_is_valid), F.lit(False))


def typed_values(elements: Column) -> Column:
    """Array of ``objects[*].value`` as structs of the three leaves, NULL where a leaf is absent."""
    return F.transform(elements, lambda e: F.try_variant_get(e, "$.value", VALUE_TYPE))


def leaf_values(values: Column, leaf: str) -> Column:
    """The present ``leaf`` strings of the typed values, in element order."""
    return F.filter(F.transform(values, lambda v: v[leaf]), lambda x: x.isNotNull())


def first_leaf(values: Column, leaf: str) -> Column:
    """The first present ``leaf`` in element order (an empty string still counts), else ``''``."""
    return F.coalesce(F.get(leaf_values(values, leaf), 0), F.lit(""))


def token_set(pins: Column) -> Column:
    """Upper-case (full Unicode) a pin list, split it on commas, drop empty tokens
    without trimming and keep each token's first occurrence, in first-seen order."""
    return F.array_distinct(F.filter(F.split(F.upper(pins), ","), lambda t: t != ""))


_TWO_32 = 1 << 32


def _u32(x: Column) -> Column:
    return F.pmod(x, F.lit(_TWO_32))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    Column expressions are trees, so reusing a column object inside another
    expression copies and re-evaluates it; a one-element ``transform`` acts as a
    local binding instead.
    """
    return F.get(F.transform(F.array(value), body), 0)


def reported_at(document: Column) -> Column:
    """The document's top-level ``reported_at`` string read as a timestamp.

    NULL when absent, not a JSON string (a number would otherwise read as a
    year) or not a readable time.
    """

    def as_time(raw: Column) -> Column:
        text = F.try_variant_get(raw, "$", "string")
        return F.when(F.schema_of_variant(raw) == "STRING", F.try_to_timestamp(text))

    return _bind(F.try_variant_get(document, "$.reported_at", "variant"), as_time)


def java_string_hash(text: Column) -> Column:
    """Java's ``String.hashCode`` of ``text`` as an unsigned 32-bit value in a bigint.

    The hash runs over UTF-16 code units, read here from the UTF-16BE encoding.
    """

    def over_hex(hexed: Column) -> Column:
        units = F.transform(
            F.sequence(F.lit(1), F.length(hexed), F.lit(4)),
            lambda i: F.conv(F.substr(hexed, i, F.lit(4)), 16, 10).cast("bigint"),
        )
        return F.aggregate(units, F.lit(0).cast("bigint"), lambda acc, u: _u32(acc * 31 + u))

    return F.when(F.length(text) == 0, F.lit(0).cast("bigint")).otherwise(
        _bind(F.hex(F.encode(text, "UTF-16BE")), over_hex)
    )


def hash_trie_key(text: Column) -> Column:
    """Position of ``text`` in the iteration order of a Scala 2.12 immutable ``HashSet``.

    That set spreads the element's hash code with ``h + ~(h << 9)``,
    ``h ^ (h >>> 14)``, ``h + (h << 4)``, ``h ^ (h >>> 10)`` (32-bit arithmetic) and
    walks a trie whose levels consume 5 bits each, lowest bits first. Reading
    the spread hash as 5-bit digits, least significant first, therefore gives
    the visiting order.
    """
    h = java_string_hash(text)
    h = _bind(h, lambda x: _u32(x + (F.lit(_TWO_32 - 1) - _u32(x * 512))))
    h = _bind(h, lambda x: x.bitwiseXOR(F.shiftright(x, 14)))
    h = _bind(h, lambda x: _u32(x + _u32(x * 16)))
    h = _bind(h, lambda x: x.bitwiseXOR(F.shiftright(x, 10)))

    def digits_low_first(x: Column) -> Column:
        key = F.lit(0).cast("bigint")
        for level in range(7):
            key = key * 32 + F.shiftright(x, 5 * level).bitwiseAND(F.lit(31))
        return key

    return _bind(h, digits_low_first)


def legacy_order(tokens: Column) -> Column:
    """Tokens in the order a Scala 2.12 hash set of them iterates (equal keys by text)."""
    keyed = F.transform(tokens, lambda t: F.struct(hash_trie_key(t).alias("k"), t.alias("t")))
    return F.transform(F.array_sort(keyed), lambda s: s["t"])


def config_label(tokens: Column, order: str = "compat") -> Column:
    """Join a token set with ``-`` into its configuration label.

    ``order``:
      * ``"compat"`` – first-seen order up to four tokens, code-point order above;
      * ``"sorted"`` – code-point order always, so permutations share a label;
      * ``"legacy"`` – first-seen order up to four tokens, hash-set order above,
        as historic report files spell large sets.
    """
    if order == "sorted":
        return F.array_join(F.sort_array(tokens), "-")
    if order == "compat":
        large = F.sort_array(tokens)
    elif order == "legacy":
        large = legacy_order(tokens)
    else:
        raise ValueError(f"unknown label order {order!r}")
    return F.when(F.size(tokens) <= FIRST_SEEN_LIMIT, F.array_join(tokens, "-")).otherwise(F.array_join(large, "-"))


def count_line(label: Column, count: Column) -> Column:
    """Render a histogram entry as ``<label>, <count>``."""
    return F.concat(label, F.lit(", "), count.cast("string"))
