import pytest


def plain_match(items, labels):
    """Whether ``(test, least, most)`` items match labels one after the other, by trying every split."""
    if not items:
        return not labels
    (test, least, most), rest = items[0], items[1:]
    return any(all(map(test, labels[:n])) and plain_match(rest, labels[n:]) for n in range(least, min(most, len(labels)) + 1))


def words(*names, more=False):
    return lambda label: all(any(w.startswith(n) if more else w == n for w in label.split("_")) for n in names)


ANY = 99
PATTERNS = {
    "*": [(lambda x: True, 0, ANY)],
    "a.b": [(lambda x: x == "a", 1, 1), (lambda x: x == "b", 1, 1)],
    "a|b{2}.!a{1,2}": [(lambda x: x in "ab", 2, 2), (lambda x: x != "a", 1, 2)],
    "*{1,}.A_B%@.*{,1}": [(lambda x: True, 1, ANY), (lambda x: words("a", "b")(x.lower()), 1, 1), (lambda x: True, 0, 1)],
    "!a*|b%{2,}": [(lambda x: not x.startswith("a") and not words("b")(x), 2, ANY)],
    "b_a%*.*{2}": [(words("b", "a", more=True), 1, 1), (lambda x: True, 2, 2)],
    "a@*{,2}.b": [(lambda x: x.lower().startswith("a"), 0, 2), (lambda x: x == "b", 1, 1)],
}


def test_patterns_equal_a_plain_matcher(spark):
    from itertools import product

    from usagebook.operators.hierarchy import search_nodes

    labels = ["a", "b", "A", "b_a", "ab_ba"]
    found = [".".join(p) for n in (1, 2, 3, 4) for p in product(labels, repeat=n)]
    nodes = spark.createDataFrame([("c", str(i), None, p) for i, p in enumerate([*found, "", None])],
                                  "customer_id string, resource_natural_id string, slug string, path string")
    want = {(name, path) for name, items in PATTERNS.items() for path in found if plain_match(items, path.split("."))} | {("*", "")}
    got = [(r.pattern, r.path) for r in search_nodes(nodes, [*PATTERNS, "*"]).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("pattern", ["", "a..b", "a.%", "!"])
def test_unsound_patterns_are_refused(pattern):
    from usagebook.functions.patterns import pattern_regex

    with pytest.raises(ValueError):
        pattern_regex(pattern)
