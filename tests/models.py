"""Plain-Python statements of the order-dependent rules, row by row in arrival order."""

from __future__ import annotations


def watermarks(times, delay):
    """Watermark seen by each row: max of earlier times minus delay (None for the first)."""
    out, best = [], None
    for t in times:
        out.append(None if best is None else best - delay)
        best = t if best is None else max(best, t)
    return out


def sessions(rows, gap, delay):
    """rows: (key, t, value) in arrival order.  Returns (key, start, end, n, total, times)."""
    wms = watermarks([r[1] for r in rows], delay)
    open_: dict = {}
    done = []
    for (k, t, v), wm in zip(rows, wms):
        lst = open_.setdefault(k, [])
        if wm is not None:
            for s in [s for s in lst if s["last"] + gap - 1 <= wm]:
                done.append((k, s))
                lst.remove(s)
        touch = [s for s in lst if s["start"] <= t + gap and s["last"] + gap >= t]
        if not touch:
            if wm is not None and t + gap - 1 <= wm:
                continue
            lst.append({"start": t, "last": t, "rows": [(t, v)]})
            continue
        base = touch[0]
        for o in touch[1:]:
            base["start"] = min(base["start"], o["start"])
            base["last"] = max(base["last"], o["last"])
            base["rows"] += o["rows"]
            lst.remove(o)
        base["start"] = min(base["start"], t)
        base["last"] = max(base["last"], t)
        base["rows"].append((t, v))
    for k, lst in open_.items():
        done += [(k, s) for s in lst]
    out = []
    for k, s in done:
        vals = [v for _, v in s["rows"] if v is not None]
        out.append((k, s["start"], s["last"] + gap, len(s["rows"]), sum(vals) if vals else None))
    return out


def session_members(rows, gap, delay):
    """As ``sessions`` but each session as (key, start, [times], [row indexes]) in arrival order."""
    tagged = [(k, t, i) for i, (k, t, _) in enumerate(rows)]
    wms = watermarks([r[1] for r in rows], delay)
    open_: dict = {}
    done = []
    for (k, t, i), wm in zip(tagged, wms):
        lst = open_.setdefault(k, [])
        if wm is not None:
            for s in [s for s in lst if s["last"] + gap - 1 <= wm]:
                done.append((k, s))
                lst.remove(s)
        touch = [s for s in lst if s["start"] <= t + gap and s["last"] + gap >= t]
        if not touch:
            if wm is not None and t + gap - 1 <= wm:
                continue
            lst.append({"start": t, "last": t, "rows": [(i, t)]})
            continue
        base = touch[0]
        for o in touch[1:]:
            base["start"] = min(base["start"], o["start"])
            base["last"] = max(base["last"], o["last"])
            base["rows"] += o["rows"]
            lst.remove(o)
        base["start"] = min(base["start"], t)
        base["last"] = max(base["last"], t)
        base["rows"].append((i, t))
    for k, lst in open_.items():
        done += [(k, s) for s in lst]
    return [(k, s["start"], [t for _, t in sorted(s["rows"])], [i for i, _ in sorted(s["rows"])]) for k, s in done]


def expiring_alerts(rows, threshold, n, ttl):
    """rows: (key, seq, t, value) in arrival order.  Returns (key, fired_seq, values, first_t, last_t)."""
    bufs: dict = {}
    out = []
    for k, q, t, v in rows:
        if v is None or v < threshold:
            continue
        buf = [e for e in bufs.get(k, []) if e[0] + ttl > t]
        buf.append((t, v))
        if len(buf) >= n:
            out.append((k, q, [e[1] for e in buf], buf[0][0], buf[-1][0]))
            buf = []
        bufs[k] = buf
    return out
