"""Plain-Python, one-row-at-a-time models of the replication rules, used as brute-force references."""

from __future__ import annotations

import fnmatch

BASE_ROOT = "/mnt/sites/"
GLOBS = "*.php;*.css;*.js;*.png;*.jpg;*.pdf;*.html;*.txt;*.webp;*.mp4;*.json".split(";")
SUFFIXES = (".swp", ".swx", "~", ".part", ".crdownload", ".tmp")
PARTS = ("/cache/", "/.git/", "/node_modules/", "/uploads/sites/")


def normalize(rows):
    seen, out = set(), []
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        if r["is_directory"]:
            continue
        et = r["event_type"]
        steps = {"created": [("upload", r["src_path"])], "modified": [("upload", r["src_path"])],
                 "deleted": [("delete", r["src_path"])],
                 "moved": [("delete", r["src_path"]), ("upload", r["dest_path"])]}.get(et, [])
        for step, (op, path) in enumerate(steps):
            out.append({**r, "step": step, "op": op, "path": path})
    return out


def filter_rows(rows):
    out = []
    for r in rows:
        base = BASE_ROOT + r["site"] + "/"
        path = r["path"]
        if path is None or not path.startswith(base):
            continue
        rel = path[len(base):]
        name = rel.rsplit("/", 1)[-1]
        if not any(fnmatch.fnmatchcase(rel, g) for g in GLOBS):
            continue
        if name.startswith(".") or name.endswith(SUFFIXES) or any(p in path for p in PARTS):
            continue
        if r["event_type"] == "modified" and r["op"] == "upload" and r["is_placeholder"]:
            continue
        out.append({**r, "rel_path": rel})
    return out


def sync(rows, replica, until, window_s=5, max_size=15, idle_s=20):
    """Returns (actions, mirror, batches) following the rules one row at a time in event order, until the time ``until``."""
    rows = sorted(rows, key=lambda r: (r["ts"], r["seq"], r["step"]))
    anchor, kept = {}, []
    for r in rows:
        k = (r["site"], r["rel_path"])
        if r["op"] == "delete":
            kept.append(r)
            continue
        a = anchor.get(k)
        if a is None or (r["ts"] - a).total_seconds() >= window_s:
            kept.append(r)
            if r["succeeded"]:
                anchor[k] = r["ts"]
    state = {k: None for k in replica}
    actions = []
    for r in kept:
        k = (r["site"], r["rel_path"])
        if not r["succeeded"]:
            act = "failed"
        elif r["op"] == "delete":
            act = "delete"
            state.pop(k, None)
        else:
            act = "overwrite" if k in state else "new"
            state[k] = r["seq"]
        actions.append({**r, "action": act, "invalidate": act in ("overwrite", "delete")})
    batches = []
    by_site = {}
    for a in actions:
        if a["invalidate"]:
            by_site.setdefault(a["site"], []).append(a)
    import datetime as dt
    for site, acts in by_site.items():
        n, batch, last = 0, [], None
        for a in acts:
            if batch and (a["ts"] - last).total_seconds() > idle_s:
                n += 1
                batches += [(site, n, p, "idle", last + dt.timedelta(seconds=idle_s)) for p in batch]
                batch = []
            last = a["ts"]
            p = "/" + a["rel_path"]
            if p not in batch:
                batch.append(p)
                if len(batch) == max_size:
                    n += 1
                    batches += [(site, n, q, "size", a["ts"]) for q in batch]
                    batch = []
        if batch:
            n += 1
            idle = (until - last).total_seconds() > idle_s
            batches += [(site, n, q, *(("idle", last + dt.timedelta(seconds=idle_s)) if idle else ("end", None))) for q in batch]
    return actions, state, batches
