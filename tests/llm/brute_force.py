"""Plain versions of operators whose results no SQL can state."""

import re

VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words, min_words=12):
    """All runs (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_words, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words, runs):
    """The words left when each run keeps its first period."""
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def repaired(rows):
    """Faults, cheapest edits and repaired turns of (turn, role, text) rows, by trying every edit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        visible = VISIBLE.findall(text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    def fits(last, role):
        return role[:1] in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[last]

    def with_insertions(best):
        for _ in range(3):
            for last, (cost, edits, turns) in list(best.items()):
                for role in ("user", "assistant"):
                    option = cost + 3, edits + "I", (*turns, (role, ""))
                    if fits(last, role) and option < best.get(role[0], (10**9,)):
                        best[role[0]] = option
        return best

    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, edits, turns) in with_insertions(best).items():
            options = [(last, (cost + 4, edits + "D", turns))]
            if fault not in ("blank", "duplicate"):
                cut_off = 3 * (fault == "truncated")
                options += [(r[:1], (cost + cut_off + price, edits + edit, (*turns, (r, text))))
                            for edit, r, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3))
                            if fits(last, r)]
            for place, option in options:
                after[place] = min(option, after.get(place, option))
        best = after
    cost, edits, turns = min(v for k, v in with_insertions(best).items() if k in ("", "a"))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, edits), list(turns)
