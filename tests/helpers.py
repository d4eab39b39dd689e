import math


def _clean(v):
    if isinstance(v, (list, tuple)):
        return tuple(_clean(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "nan" if math.isnan(x) else round(x, 4)
        out.append((x is None, str(x)))
    return tuple(out)


def rows_of(records):
    return sorted((tuple(_clean(x) for x in r) for r in records), key=_key)


def same_value(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert same_value(g, w), f"{g} != {w}"
