"""What the text operators should return, written plainly over lists of rows."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def url_parts(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest, maxsplit=1)[0]
    return host.translate(LOWER), re.split(r"[?#]", rest[len(host):], maxsplit=1)[0]


def hits(text: str | None, items: list[tuple[object, str | None]], window: int) -> tuple[int, int, list[str]]:
    """Words, words hit, and the items that hit, of one document."""
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        n = min(window, len(own))
        runs = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in runs:
                hit.update(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(doc), len(hit), sorted(found)


def credentials(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    name = "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_") + "?"
    name += "[kK][eE][yY]"
    found = [("assign", m.start(), m.end()) for m in
             re.finditer(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    own = words(text)
    return {tuple(own[i:i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def near_groups(rows: list[tuple[int, str | None]], least: float = 0.8) -> dict[int, int]:
    """The smallest id linked with each id by equal texts or near ones."""
    parts = {i: (t or "", shingles(t)) for i, t in rows}
    root = {i: i for i in parts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(parts)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            (ta, sa), (tb, sb) = parts[a], parts[b]
            if ta == tb or sa and sb and len(sa & sb) >= least * len(sa | sb):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {i: top(i) for i in ids}


def without_shared_lines(rows: list[tuple[int, str | None, str | None]], least: int) -> dict[int, str | None]:
    """Texts of (id, text, source) without lines of ``least`` sources, but for the smallest id's."""
    strip = lambda line: line.strip(" \t\r")
    sites, first = defaultdict(set), {}
    for i, text, source in rows:
        for line in map(strip, (text or "").split("\n")):
            sites[line].add(source)
            first[line] = min(i, first.get(line, i))
    gone = lambda i, line: strip(line) and len(sites[strip(line)]) >= least and first[strip(line)] != i
    return {i: text if text is None else "\n".join(x for x in text.split("\n") if not gone(i, x))
            for i, text, _ in rows}


def mix_targets(sizes: dict[str | None, int], weights=(5, 2, 1), share=1.5, most=2) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def runs(words: list[str], least: int = 24) -> list[tuple[int, int, int]]:
    """Start, length and period of all stretches that repeat a period three times or more."""
    found = {}
    for q in range(len(words) // 3, 0, -1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i > start and i + q - start >= max(least, 3 * q):
                    found[start, i + q - start] = q
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def phrases(rows: list[tuple[str | None, str | None]], best: int = 2000) -> list[tuple]:
    """``lang, rank, phrase, a, l, r, n, score`` of the collocations in (lang, text) rows."""
    counts, out = defaultdict(lambda: defaultdict(int)), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            for k in range(4):
                for i in range(len(own) - max(k, 1) + 1):
                    counts[lang or "und"][tuple(own[i:i + k])] += 1
    for lang, f in counts.items():
        found = []
        for p in [p for p, a in f.items() if len(p) > 1 and a >= 10]:
            longer = [f[q] for q in (f if len(p) == 2 else ()) if len(q) == 3 and f[q] >= 10 and p in (q[:2], q[1:])]
            if 100 * max(longer, default=0) < 50 * f[p] or not longer:
                score, _, left, right = min((10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)
