import random
import time

from hitlake.llm import credentials
from hitlake.llm.automata import Automaton


def test_spans_equal_those_of_comparing_each_with_all():
    # made-up credentials for the test
    rnd = random.Random(6)
    text = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    hexes, mixed = "0123456789abcdef", "abcXYZ0123456789"
    automata = {credentials.ASSIGN: Automaton([text(mixed, 20) for _ in range(50)])}
    parts = [lambda: "token = " + text(mixed, 16), lambda: text(hexes, 20), lambda: text(mixed, 24), lambda: "plain words", lambda: "AKIA" + text("ABC123", 16)]
    for _ in range(50):
        whole = rnd.choice([" ", ",", ""]).join(rnd.choice(parts)() for _ in range(30))
        fixed = [(start, end) for _, start, end, _ in credentials.fixed_matches(whole)]
        expected = [(m.start(), m.end()) for m in credentials.CANDIDATE.finditer(whole)
                    if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0]) and not any(a < m.end() and m.start() < b for a, b in fixed)
                    and credentials.likelihood(automata, m[0]) >= credentials.MARGIN_BITS]
        assert [(s.start, s.end) for s in credentials.find_spans(whole, automata) if s.kind == credentials.LEARNED] == expected


def test_long_lists_of_hashes_take_seconds():
    line = "0123456789abcdef0123456789abcdef "
    start = time.monotonic()
    assert len(credentials.find_spans(line * 60_000, {})) == 60_000
    assert time.monotonic() - start < 15
