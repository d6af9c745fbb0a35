"""Plain single-process versions of the text operators, to compare results with."""

import re
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def similar_groups(rows, words, percent):
    sets, root = {}, {}
    for number, text in rows:
        own = WORD.findall(lower(text))
        grams = [tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))] if own else []
        sets[number], root[number] = frozenset(grams), number

    def find(number):
        while root[number] != number:
            number = root[number]
        return number

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {number: (len(own), find(number)) for number, own in sets.items()}


def without_repeats(rows, length):
    seen, result = set(), {}
    for number, text in sorted(rows, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone |= set(range(i, i + length))
            seen.add(window)
        result[number] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return result


def benchmark_hits(rows, items, length):
    owners = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text))
        width = min(length, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            owners[tuple(words[i:i + width])].add(str(item))
    result = {}
    for number, text in rows:
        words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
        for width in {len(window) for window in owners}:
            for i in range(len(words) - width + 1):
                if own := owners.get(tuple(words[i:i + width])):
                    hit |= set(range(i, i + width))
                    found |= own
        result[number] = (len(words), len(hit), sorted(found))
    return result


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def personal_data(text):
    text = text or ""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0:
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], ["email", "ip", "card", "phone"].index(s[2])))


def source_audit(rows, least_docs, top_terms):
    groups, docs = defaultdict(Counter), Counter()
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or "", source or ""].update(terms)
        docs.update((lang or "", term) for term in set(terms))
    found = set()
    for lang, source in groups:
        kept = sorted(term for (own, term), n in docs.items() if own == lang and n >= least_docs)
        whole = sum((own for (name, _), own in groups.items() if name == lang), Counter())

        def shares(counts, kept=kept):
            total = sum(counts[term] for term in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, average = shares(groups[lang, source]), shares(whole)
        pairs = [(sum(abs(own[t] - p) for t, p in shares(other).items()), name)
                 for (other_lang, name), other in groups.items() if other_lang == lang and name != source]
        terms = [(own[t] - average[t], t) for t in kept if own[t] > average[t] and groups[lang, source][t]]
        for part, values, most in (("pair", pairs, None), ("term", terms, top_terms)):
            order = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
            found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(order, 1)}
    return found


def robust_moments(rows, floors, steps, factor):
    """Mean and covariance of the nearest 75 percent, from three starts, for one group of vectors."""
    def quantile(values, share):
        return np.sort(values, axis=0)[int(np.ceil(share * len(values))) - 1]

    floor, median = np.diag(np.square(floors)), quantile(rows, 0.5)
    spread = (quantile(rows, 0.75) - quantile(rows, 0.25)) / 1.35
    found = []
    for mean, cov in [(median, 0 * floor), (median, np.diag(spread ** 2)), (rows.mean(0), np.cov(rows.T, bias=True))]:
        for _ in range(steps):
            apart = rows - mean
            distance = np.sqrt(np.sum(apart @ np.linalg.inv(cov + floor) * apart, axis=1))
            core = rows[distance <= quantile(distance, 0.75)]
            mean, cov = core.mean(0), factor * np.cov(core.T, bias=True)
        found.append((np.linalg.det(cov + floor), mean, cov))
    return min(found, key=lambda f: f[0])[1:]
