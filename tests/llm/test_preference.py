"""Preference pairs against a plain rendering of conversations made up here."""

from carelake.llm.preference import preference_pairs

HI, ASK, GOOD, BAD, MORE = (("user", "Hi é"), ("user", "Why?"), ("assistant", "Because."),
                            ("assistant", "No"), ("user", "Thanks"))


def shown(turns):
    return "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for role, text in turns)


def test_pairs(spark):
    versions = {
        1: ([HI, GOOD, ASK, GOOD, MORE], [HI, GOOD, ASK, BAD]),
        2: ([HI, GOOD], [HI, GOOD]),
        3: ([HI, GOOD], []),
        4: ([ASK, BAD], [HI, BAD]),
        5: ([(None, None), GOOD], [(None, None), BAD]),
        6: ([HI, GOOD, MORE, GOOD], [HI, GOOD]),
    }
    schema = "conv_id long, turn long, role string, text string, prompt string"
    chosen, rejected = (spark.createDataFrame(
        [(c, t, *turn, "x") for c, v in versions.items() for t, turn in enumerate(v[side])] * 2
        + [(None, 0, "user", "lost", "x")], schema) for side in (0, 1))
    rows = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    assert rows.keys() == versions.keys()
    for conv, (a, b) in versions.items():
        r, n = rows[conv], 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        assert (r.n_prompt_turns, r.prompt, r.chosen, r.rejected) == (n, shown(a[:n]), shown(a[n:]), shown(b[n:]))
        for text, spans, turns in ((r.chosen, r.chosen_spans, a[n:]), (r.rejected, r.rejected_spans, b[n:])):
            learned = [text[s.start:s.start + s.length] for s in spans]
            assert learned == [f"{text}<|end|>\n" for role, text in turns if role == "assistant"]
    assert preference_pairs(chosen.limit(0), rejected.limit(0)).count() == 0
