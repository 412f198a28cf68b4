import re

from loadwright.llm import secrets

# Made-up credentials for the test.
KEY = "AKIA" + "Q7" * 8
TOKEN = "xK9dP2mQ7vL4nR8tB3wZ"


def plain(text):
    """The three fixed kinds by their plain patterns, lengths checked afterwards."""
    found = []
    keyword = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, pattern, size, group in ((0, re.compile(keyword, re.I | re.A), 12, 2), (1, re.compile("AKIA[A-Z0-9]+"), 18, 0), (2, re.compile("[0-9a-f]+"), 16, 0)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= size]
    return sorted(found)


def test_fixed_kinds_follow_their_patterns():
    hexes = "0123456789abcdef" * 2
    texts = [
        f'Token = "{hexes}" and {KEY}', f"secret: token = {TOKEN}", "password=short", "API_KEY:'abc.def=ghi-jkl'", "AKIAAKIA" + "B" * 14,
        f"é{hexes}é apikey  :  {TOKEN}", "paſſword=abcdefghijklmnop to\u212aen=abcdefghijklmnop", "passwd=token=abcdefghijkl", "", "f" * 15, "f" * 100_000,
    ]
    for text in texts:
        assert [c[:3] for c in secrets.find_candidates(text) if c[1] < 3] == plain(text), text


def test_values_of_many_owners_are_examples(spark):
    rows = [(1, f"key {TOKEN} here", "a"), (2, f"{KEY}", "a"), (3, f"see {KEY}", "b"), (4, None, None), (5, "", "c"), (6, TOKEN[::-1], "b"), (7, TOKEN[::-1], "c")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, value int")
    got = {r.doc_id: [(s.kind, s.start, s.end, s.owners, s.live) for s in r.secrets] for r in secrets.scan_secrets(df).collect()}
    assert got == {1: [(3, 4, 24, 1, True)], 2: [(1, 0, 20, 2, False)], 3: [(1, 4, 24, 2, False)], 4: [], 5: [], 6: [], 7: []}
    assert secrets.scan_secrets(df.limit(0)).count() == 0
