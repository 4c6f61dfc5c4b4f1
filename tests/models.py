"""Row-by-row Python models of the jobs, written straight from their specs.

They walk the rows in order with plain loops and dictionaries, the way a
single-threaded stream processor would, and serve as brute-force references
for the distributed Spark jobs.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq

INT_RE = re.compile(r"-?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DOUBLE_MIN = 4.9e-324
I64 = (-(2 ** 63), 2 ** 63 - 1)


def load(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{base}/{name}.parquet").to_pandas()


def jsplit(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jtrim(s: str) -> str:
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 32:
        a += 1
    while b > a and ord(s[b - 1]) <= 32:
        b -= 1
    return s[a:b]


def u16(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def as_int(s: str):
    if s is None or not INT_RE.fullmatch(s):
        return None
    v = int(s)
    return v if I64[0] <= v <= I64[1] else None


def as_dec(s: str):
    if s is None or not DEC_RE.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def parse_sensor(line):
    if line is None:
        return None
    p = jsplit(line, ",")
    if len(p) < 3:
        return None
    ts, t = as_int(p[1]), as_dec(jtrim(p[2]))
    if ts is None or t is None:
        return None
    return p[0], ts, t


def parse_click(line):
    if line is None:
        return None
    p = jsplit(line, " ")
    if len(p) < 3:
        return None
    ts = as_int(jtrim(p[2]))
    if ts is None:
        return None
    return jtrim(p[0]), jtrim(p[1]), ts


def csv_fields(line):
    """Fields of a CSV line, read character by character; None if a quoted field does not end at a comma."""
    fields, at = [], 0
    while True:
        field = ""
        if line[at:at + 1] == '"':
            at += 1
            while at < len(line) and (line[at] != '"' or line[at + 1:at + 2] == '"'):
                field += line[at]
                at += 2 if line[at] == '"' else 1
            if at == len(line) or line[at + 1:at + 2] not in ("", ","):
                return None
            at += 1
        else:
            while at < len(line) and line[at] != ",":
                field += line[at]
                at += 1
        fields.append(field)
        if at == len(line):
            return fields
        at += 1


def parse_csv(line):
    if line is None:
        return None
    fields = csv_fields(line)
    if fields is None or len(fields) != 3:
        return None
    ts_text = fields[2] or ""
    ts = as_int(ts_text)
    if ts is None:
        return None
    return fields[0] or None, fields[1] or None, ts


def double_text(x: float) -> str:
    """Java Double.toString with shortest round-trip digits."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    digits = "".join(map(str, d.as_tuple().digits)).rstrip("0") or "0"
    exp = d.adjusted()
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole = digits[:exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp}"


def ts_text(ms: int) -> str:
    t = pd.Timestamp(ms, unit="ms", tz="UTC")
    frac = f"{ms % 1000:03d}".rstrip("0") or "0"
    return t.strftime("%Y-%m-%d %H:%M:%S") + "." + frac


def java_hash(s: str, factor: int = 33) -> int:
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) % 2 ** 32
    v = (h * factor) % 2 ** 32
    return v - 2 ** 32 if v >= 2 ** 31 else v


# ---------------------------------------------------------------- text jobs

def word_count(lines: pd.DataFrame) -> pd.DataFrame:
    c = defaultdict(int)
    for line in lines.line:
        for w in jsplit(line, " "):
            c[w] += 1
    return pd.DataFrame({"word": list(c), "count": list(c.values())})


def word_count_running(lines: pd.DataFrame) -> pd.DataFrame:
    c = defaultdict(int)
    rows = []
    for seq, line in lines.sort_values("seq")[["seq", "line"]].itertuples(index=False):
        for pos, w in enumerate(jsplit(line, " ")):
            c[w] += 1
            rows.append((seq, pos, w, c[w]))
    return pd.DataFrame(rows, columns=["seq", "pos", "word", "count"])


# -------------------------------------------------------------- sensor jobs

def by_seq(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("seq", kind="stable")


def keyed_running_count(r):
    c = defaultdict(int)
    rows = []
    for seq, i in by_seq(r)[["seq", "id"]].itertuples(index=False):
        c[i] += 1
        rows.append((seq, i, c[i]))
    return pd.DataFrame(rows, columns=["seq", "id", "n"])


def rolling_max_by(r):
    best = {}
    rows = []
    for seq, i, ts, t in by_seq(r)[["seq", "id", "ts_ms", "temperature"]].itertuples(index=False):
        if i not in best or t > best[i][2]:
            best[i] = (seq, ts, t)
        rows.append((seq, i) + best[i])
    return pd.DataFrame(rows, columns=["seq", "id", "max_seq", "max_ts_ms", "max_temperature"])


def rolling_max(r):
    first, mx = {}, {}
    rows = []
    for seq, i, ts, t in by_seq(r)[["seq", "id", "ts_ms", "temperature"]].itertuples(index=False):
        first.setdefault(i, ts)
        mx[i] = max(mx.get(i, t), t)
        rows.append((seq, i, first[i], mx[i]))
    return pd.DataFrame(rows, columns=["seq", "id", "ts_ms", "temperature"])


def rolling_reduce(r):
    mx = {}
    rows = []
    for seq, i, ts, t in by_seq(r)[["seq", "id", "ts_ms", "temperature"]].itertuples(index=False):
        mx[i] = max(mx.get(i, t), t)
        rows.append((seq, i, ts, mx[i]))
    return pd.DataFrame(rows, columns=["seq", "id", "ts_ms", "temperature"])


def count_window_avg(r, size=10, slide=2):
    hist = defaultdict(list)
    rows = []
    for seq, i, t in by_seq(r)[["seq", "id", "temperature"]].itertuples(index=False):
        hist[i].append(t)
        n = len(hist[i])
        if n % slide == 0:
            last = hist[i][-size:]
            rows.append((seq, i, n, sum(last) / len(last)))
    return pd.DataFrame(rows, columns=["seq", "id", "n", "avg_temp"])


def jump_alert(r, threshold=10.0):
    prev = {}
    rows = []
    for seq, i, t in by_seq(r)[["seq", "id", "temperature"]].itertuples(index=False):
        if i in prev and abs(t - prev[i]) >= threshold:
            rows.append((seq, i, prev[i], t))
        prev[i] = t
    return pd.DataFrame(rows, columns=["seq", "id", "previous_temp", "current_temp"])


def rising_alert(r, interval=10000):
    high = int(r.ts_ms.max())
    out = []
    for i, g in r.sort_values(["ts_ms", "seq"]).groupby("id", sort=False):
        prev, pending = DOUBLE_MIN, None
        for ts, t in g[["ts_ms", "temperature"]].itertuples(index=False):
            if pending is not None and ts > pending:
                out.append((i, pending))
                pending = None
            if t > prev and pending is None:
                pending = ts + interval
            elif t < prev:
                pending = None
            prev = t
        if pending is not None and pending < high:
            out.append((i, pending))
    return pd.DataFrame(out, columns=["id", "alert_ms"])


def retract_avg(r):
    s, n = defaultdict(Decimal), defaultdict(int)
    rows = []
    for seq, i, t in by_seq(r)[["seq", "id", "temperature"]].itertuples(index=False):
        d = Decimal(repr(t))
        old = s[i] / n[i] if n[i] else None
        s[i] += d
        n[i] += 1
        new = s[i] / n[i]
        if old is None:
            rows.append((seq, 0, True, i, float(new)))
        elif new != old:
            rows.append((seq, 0, False, i, float(old)))
            rows.append((seq, 1, True, i, float(new)))
    return pd.DataFrame(rows, columns=["seq", "step", "is_add", "id", "avg_temp"])


def session_count(r, gap=60000):
    rows = []
    for i, g in r.sort_values(["ts_ms", "seq"]).groupby("id", sort=False):
        start = last = None
        n = 0
        for ts in g.ts_ms:
            if start is not None and ts - last > gap:
                rows.append((i, start, last + gap, n))
                start, n = None, 0
            if start is None:
                start = ts
            last, n = ts, n + 1
        rows.append((i, start, last + gap, n))
    return pd.DataFrame(rows, columns=["id", "session_start", "session_end", "count"])


def keyed_timers(r, delay=10000):
    high = int(r.ts_ms.max())
    rows = [("row", s, i, ts, u16(i)) for s, i, ts in r[["seq", "id", "ts_ms"]].itertuples(index=False)]
    due = {(i, ts + delay) for i, ts in r[["id", "ts_ms"]].itertuples(index=False) if ts + delay < high}
    rows += [("timer", None, i, d, None) for i, d in due]
    return pd.DataFrame(rows, columns=["kind", "seq", "id", "at_ms", "value"])


# --------------------------------------------------------------- click jobs

def changelog(clicks, key="user_id"):
    total, seen = {}, set()
    rows = []
    for seq, u, url in by_seq(clicks)[["seq", key, "url"]].itertuples(index=False):
        k = u
        old = total.get(k, 0)
        new = old + (0 if url is None or (isinstance(url, float) and math.isnan(url)) else 1)
        total[k] = new
        if k not in seen:
            seen.add(k)
            rows.append((seq, 0, "+I", u, new))
        elif new != old:
            rows.append((seq, 0, "-U", u, old))
            rows.append((seq, 1, "+U", u, new))
    return pd.DataFrame(rows, columns=["seq", "step", "kind", "user_id", "total"])


def every_n_avg(clicks, n=5, reset=False):
    hist = defaultdict(list)
    rows = []
    for seq, u, ts in by_seq(clicks)[["seq", "user_id", "ts_ms"]].itertuples(index=False):
        hist[u].append(ts)
        k = len(hist[u])
        if k % n == 0:
            vals = hist[u][-n:] if reset else hist[u]
            rows.append((seq, u, k, sum(vals) // len(vals)))
    return pd.DataFrame(rows, columns=["seq", "user_id", "k", "avg_ts_ms"])


def periodic_pv(clicks, period=10000):
    high = int(clicks.ts_ms.max())
    rows = []
    for u, g in clicks.groupby("user_id"):
        ts = sorted(g.ts_ms)
        t0 = ts[0]
        k, j = 1, 0
        while t0 + k * period < high:
            tick = t0 + k * period
            while j < len(ts) and ts[j] <= tick:
                j += 1
            rows.append((u, tick, j))
            k += 1
    return pd.DataFrame(rows, columns=["user_id", "tick_ms", "views"])


def classify(clicks, size=10000, delay=2000, lateness=60000):
    m = None
    out = []
    for row in by_seq(clicks).itertuples(index=False):
        ts = row.ts_ms
        start = ts - ts % size
        end = start + size
        if m is None or m < end + delay:
            c = "on_time"
        elif m < end + delay + lateness:
            c = "late"
        else:
            c = "dropped"
        out.append((row, start, end, c))
        m = ts if m is None else max(m, ts)
    return out


def late_window_updates(clicks, size=10000, delay=2000, lateness=60000):
    on, late = defaultdict(int), defaultdict(int)
    rows = []
    for row, start, end, c in classify(clicks, size, delay, lateness):
        k = (row.url, start)
        if c == "on_time":
            on[k] += 1
        elif c == "late":
            late[k] += 1
            rows.append((row.url, start, end, late[k], on.get(k, 0) + late[k]))
    for (url, start), n in on.items():
        rows.append((url, start, start + size, 0, n))
    return pd.DataFrame(rows, columns=["url", "window_start", "window_end", "firing", "views"])


def late_side_output(clicks, **kw):
    rows = [(r.seq, r.user_id, r.url, r.ts_ms) for r, _, _, c in classify(clicks, **kw)
            if c == "dropped"]
    return pd.DataFrame(rows, columns=["seq", "user_id", "url", "ts_ms"])


def late_row_audit(clicks, size=10000, **kw):
    c = defaultdict(lambda: [0, 0, 0])
    idx = {"on_time": 0, "late": 1, "dropped": 2}
    for r, start, _, cls in classify(clicks, size, **kw):
        c[(r.url, start)][idx[cls]] += 1
    rows = [(u, s, s + size, *v) for (u, s), v in c.items()]
    return pd.DataFrame(rows, columns=["url", "window_start", "window_end", "on_time", "late",
                                       "dropped"])


def closed_windows(clicks, size=10000, delay=2000):
    high = int(clicks.ts_ms.max())
    c = defaultdict(int)
    for r, start, end, cls in classify(clicks, size, delay, 0):
        if cls == "on_time" and end + delay <= high:
            c[(r.url, start)] += 1
    rows = [(u, s, s + size, v) for (u, s), v in c.items()]
    return pd.DataFrame(rows, columns=["url", "window_start", "window_end", "views"])


def slide_windows(ts, size, slide):
    last = ts - ts % slide
    s = last
    while s > ts - size:
        yield s
        s -= slide


def top_n(clicks, size=10000, slide=5000, n=2):
    c = defaultdict(int)
    for url, ts in clicks[clicks.url.notna()][["url", "ts_ms"]].itertuples(index=False):
        for s in slide_windows(ts, size, slide):
            c[(s, url)] += 1
    per = defaultdict(list)
    for (s, url), v in c.items():
        per[s].append((-v, url.encode("utf-8"), url, v))
    rows = []
    for s, items in per.items():
        for rank, item in enumerate(sorted(items)[:n], 1):
            rows.append((s, s + size, rank, item[2], item[3]))
    return pd.DataFrame(rows, columns=["window_start", "window_end", "rank", "url", "views"])


def traffic_summary(clicks, size=10000):
    pv, users, urls = defaultdict(int), defaultdict(set), defaultdict(lambda: defaultdict(int))
    for u, url, ts in clicks[["user_id", "url", "ts_ms"]].itertuples(index=False):
        s = ts - ts % size
        pv[s] += 1
        users[s].add(u)
        if url is not None:
            urls[s][url] += 1
    rows = []
    for s in pv:
        best = min(((-v, url.encode("utf-8"), url, v) for url, v in urls[s].items()),
                   default=None)
        rows.append((s, s + size, pv[s], len(users[s]), pv[s] / len(users[s]),
                     best[2] if best else None, best[3] if best else 0))
    return pd.DataFrame(rows, columns=["window_start", "window_end", "pv", "uv", "pv_per_uv",
                                       "top_url", "top_views"])
