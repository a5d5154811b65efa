"""A plain-Python model of the wiring-line rules, line by line, for checking the Spark code.

It follows the written rules directly with the standard ``json`` module and is
only meant for test-sized inputs.
"""

from __future__ import annotations

import json
from collections import Counter

MARKER = "hvac_pins"
LEAVES = ("hvac_pins", "email", "postal_code")


class Invalid(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise Invalid(f"not JSON: {name}")


def parse(line: str):
    """``(ind, values)`` for a valid marker line, ``values`` a list of leaf dicts; ``None`` if invalid."""
    if "," not in line:
        return None
    ind, payload = line.split(",", 1)
    try:
        doc = json.loads(payload, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    except (ValueError, Invalid):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("objects"), list):
        return None
    values = []
    for element in doc["objects"]:
        if not isinstance(element, dict) or not isinstance(element.get("value"), dict):
            return None
        value = element["value"]
        for leaf in LEAVES:
            if leaf in value and not isinstance(value[leaf], str):
                return None
        values.append({leaf: value.get(leaf) for leaf in LEAVES})
    return ind, values


def marker_lines(lines):
    return [line for line in lines if MARKER in line]


def valid_docs(lines):
    out = []
    for line in marker_lines(lines):
        parsed = parse(line)
        if parsed is not None:
            out.append(parsed)
    return out


def token_set(pins: str) -> list[str]:
    seen = []
    for token in pins.upper().split(","):
        if token and token not in seen:
            seen.append(token)
    return seen


def first(values, leaf):
    for v in values:
        if v[leaf] is not None:
            return v[leaf]
    return ""


def label(tokens, order):
    if order == "sorted" or (order == "compat" and len(tokens) > 4):
        return "-".join(sorted(tokens, key=lambda t: [ord(c) for c in t]))
    return "-".join(tokens)


def records(lines, order="compat"):
    out = []
    for ind, values in valid_docs(lines):
        email, postal = first(values, "email"), first(values, "postal_code")
        for v in values:
            if v["hvac_pins"] is None:
                continue
            tokens = token_set(v["hvac_pins"])
            if tokens:
                out.append((ind, label(tokens, order), email, postal))
    return out


def histogram(lines, order="compat"):
    counts = Counter(config for _, config, _, _ in records(lines, order))
    return sorted(counts.items(), key=lambda kv: (-kv[1], [ord(c) for c in kv[0]]))


def reported_at(payload_doc):
    """The document's reported_at as a naive UTC datetime, or None."""
    from datetime import datetime, timezone

    value = payload_doc.get("reported_at") if isinstance(payload_doc, dict) else None
    if not isinstance(value, str):
        return None
    try:
        moment = datetime.fromisoformat(value)
    except ValueError:
        return None
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return moment


def latest_configs(lines, order="compat"):
    """{ind: (reported_at, configs)} for each device's latest timestamped valid document."""
    best = {}
    for line in marker_lines(lines):
        parsed = parse(line)
        if parsed is None:
            continue
        ind, values = parsed
        moment = reported_at(json.loads(line.split(",", 1)[1]))
        if moment is None:
            continue
        configs = []
        for v in values:
            if v["hvac_pins"] is not None:
                tokens = token_set(v["hvac_pins"])
                if tokens:
                    configs.append(label(tokens, order))
        candidate = (moment, configs)
        if ind not in best or candidate > best[ind]:
            best[ind] = candidate
    return best


def java_hash(text: str) -> int:
    """Java String.hashCode as an unsigned 32-bit value."""
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i : i + 2], "big")) % (1 << 32)
    return h


def hash_set_order(tokens):
    """Tokens in the iteration order of a Scala 2.12 immutable HashSet of them."""
    mask = (1 << 32) - 1

    def digits(token):
        h = java_hash(token)
        h = (h + (~(h << 9) & mask)) & mask
        h ^= h >> 14
        h = (h + (h << 4)) & mask
        h ^= h >> 10
        return [(h >> (5 * level)) & 31 for level in range(7)], token

    return sorted(tokens, key=digits)


def legacy_label(tokens):
    return "-".join(tokens if len(tokens) <= 4 else hash_set_order(tokens))


def daily_counts(lines, order="compat"):
    """Counter of (UTC day, label) over the sets of valid documents with a report time."""
    counts = Counter()
    for line in marker_lines(lines):
        parsed = parse(line)
        if parsed is None:
            continue
        moment = reported_at(json.loads(line.split(",", 1)[1]))
        if moment is None:
            continue
        for v in parsed[1]:
            if v["hvac_pins"] is not None and token_set(v["hvac_pins"]):
                counts[(moment.date(), label(token_set(v["hvac_pins"]), order))] += 1
    return counts
