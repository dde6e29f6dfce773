"""Brute-force reference answers, in plain Python over rows held in memory.

Each function restates a query's rules as simply as possible (loops and
dicts), independently of the Spark operators, so tests can compare the two on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re

SECTIONS = ("profile", "preferences", "privacy", "compliance")


def loads(s):
    """(value, ok) of JSON text."""
    if s is None:
        return None, False
    try:
        return json.loads(s), True
    except (ValueError, TypeError):
        return None, False


def exact(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        i = int(v)
        return i if -2**63 <= i < 2**63 else None
    return None


def jtrim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 32:
        i += 1
    while j > i and ord(s[j - 1]) <= 32:
        j -= 1
    return s[i:j]


def micros(v):
    i = exact(v)
    if i is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=i)


# ---------------------------------------------------------------- change log

def section_changes(rows, dedupe=True):
    """Changes of public.user_<section>, one per lsn, with decoded fields."""
    seen = set()
    out = []
    for r in rows:
        src = r["source"]
        if src["schema"] != "public" or src["table"] not in [f"user_{s}" for s in SECTIONS]:
            continue
        if dedupe:
            if r["lsn"] in seen:
                continue
            seen.add(r["lsn"])
        sec = src["table"][5:]
        a, ok = loads(r["after_json"])
        is_obj = ok and isinstance(a, dict)
        k, kok = loads(r["key_json"])
        k = k if kok and isinstance(k, dict) else {}
        b, bok = loads(r["before_json"])
        b = b if bok and isinstance(b, dict) else {}
        if r["op"] == "d":
            uid = exact(k.get("user_id"))
            if uid is None:
                uid = exact(b.get("user_id"))
        else:
            uid = None
            if is_obj:
                for cand in (a.get("user_id"), a.get("id")):
                    uid = exact(cand)
                    if uid is not None:
                        break
            if uid is None:
                uid = exact(k.get("user_id"))
        d = dict(lsn=r["lsn"], op=r["op"], section=sec, user_id=uid, is_obj=is_obj,
                 after=a if is_obj else None, after_json=r["after_json"], ts=src["ts"],
                 received_at=r["received_at"], key_json=r["key_json"])
        if is_obj:
            d["has_field"] = sec in a
            f = a.get(sec)
            d["field"] = f
            if sec not in a:
                d["value"], d["text_obj"] = a, False
            elif isinstance(f, str):
                pv, pok = loads(f)
                d["value"] = pv if pok else f
                d["text_obj"] = pok and isinstance(pv, dict)
            else:
                d["value"], d["text_obj"] = f, False
            d["updated_at"] = micros(a.get("updated_at"))
        out.append(d)
    return out


def accepted(ch):
    return [c for c in ch if c["op"] in ("r", "c", "u") and c["is_obj"] and c["user_id"] is not None]


def usable_profile(c):
    return c["text_obj"] and isinstance(c["value"].get("address"), str)


def latest(changes, key=lambda c: (c["user_id"], c["section"])):
    best = {}
    for c in changes:
        k = key(c)
        if k not in best or best[k]["lsn"] < c["lsn"]:
            best[k] = c
    return best


def business_event_join(rows, deletes="drop", as_of=None):
    ch = section_changes(rows)
    if as_of is not None:
        ch = [c for c in ch if c["ts"] <= as_of]
    use = accepted(ch)
    if deletes == "apply":
        use += [c for c in ch if c["op"] == "d" and c["user_id"] is not None]
    best = latest(use)
    out = {}
    for (u, s), c in best.items():
        if s == "profile" and c["op"] != "d":
            out[u] = {"user_id": u, "profile": c["value"]}
    for (u, s), c in best.items():
        if u in out and s != "profile":
            out[u][s] = None if c["op"] == "d" else c["value"]
    for u in out:
        for s in SECTIONS:
            out[u].setdefault(s, None)
    return out


def zip_index(points):
    idx = {}
    for r in sorted(points, key=lambda r: r["line_no"]):
        p = r["properties"]
        if p is None:
            continue
        k = jtrim((p["number"] or "").lower()) + " " + jtrim((p["street"] or "").lower())
        if k == " ":
            continue
        if k not in idx:
            idx[k] = (jtrim(p["postcode"] or ""), r["line_no"])
    return idx


def exact_index(points):
    idx = {}
    for r in sorted(points, key=lambda r: r["line_no"]):
        p = r["properties"]
        if p is None:
            continue
        e = {f: (p[f] or "") for f in ("number", "street", "city", "region", "postcode")}
        k = (e["number"] + " " + e["street"] + "," + e["city"] + "," + e["region"]).lower()
        idx[k] = (e["postcode"], r["line_no"])
    return idx


def zip_outcome(address, idx, city="san jose"):
    """(outcome, zipcode) of an address under the containment rules."""
    a = address.lower().replace(",", "")
    if city not in a:
        return "gated_out", "00000"
    best = None
    for k, (pc, ln) in idx.items():
        if k in a or a in k:
            cand = (len(k), -ln, pc)
            if best is None or cand[:2] > best[:2]:
                best = cand
    if best is None:
        return "unmatched", "00000"
    return ("matched_empty" if best[2] == "" else "matched"), best[2]


def current_enriched(rows, points, policy=None):
    ch = section_changes(rows)
    use = [c for c in accepted(ch) if c["section"] != "profile" or usable_profile(c)]
    best = latest(use)
    idx = zip_index(points)
    out = {}
    for (u, s), c in best.items():
        if s == "profile":
            z = zip_outcome(c["value"]["address"], idx)[1]
            p = dict(c["value"])
            p["zipcode"] = z
            out[u] = {"user_id": u, "profile": p, "zipcode": z, "updated_at": c["updated_at"]}
    for (u, s), c in best.items():
        if u in out and s != "profile":
            v = c["value"]
            if s == "privacy" and policy is not None and c["text_obj"]:
                ans = policy.get(u)
                if ans is not None:
                    v = dict(v)
                    v["doNotSellMyDataConsent"] = ans
            out[u][s] = v
    for u in out:
        for s in SECTIONS:
            out[u].setdefault(s, None)
    return out


def cdc_unwrap(rows):
    """{seq: row} of the long changelog (deletes dropped) and {lsn: reason} rejects."""
    out, rejects = {}, {}
    for c in section_changes(rows):
        if c["op"] == "d":
            continue
        if not c["is_obj"]:
            rejects[c["lsn"]] = "bad_json"
            continue
        if c["user_id"] is None:
            rejects[c["lsn"]] = "no_user_id"
            continue
        f = c["field"]
        if not c["has_field"]:
            payload = c["after_json"]
        elif isinstance(f, str):
            payload = f
        else:
            payload = json.dumps(f)
        out[c["lsn"]] = dict(user_id=c["user_id"], section=c["section"], payload=payload,
                             seq=c["lsn"], updated_at=c["updated_at"])
    return out, rejects


def changelog_latest(rows):
    log, _ = cdc_unwrap(rows)
    best = {}
    for r in log.values():
        k = (r["user_id"], r["section"])
        if k not in best or best[k]["seq"] < r["seq"]:
            best[k] = r
    return best


def change_quarantine(rows):
    out = {}
    for c in section_changes(rows):
        if c["op"] == "d":
            continue
        if not c["is_obj"]:
            out[c["lsn"]] = (c["section"], "bad_json")
        elif c["user_id"] is None:
            out[c["lsn"]] = (c["section"], "no_user_id")
        elif c["section"] == "profile" and not usable_profile(c):
            out[c["lsn"]] = (c["section"], "bad_profile")
    return out


def key_constraints(rows):
    ch = [c for c in section_changes(rows) if c["op"] in ("r", "c") and c["is_obj"]]
    out = {}
    for c in ch:
        if c["user_id"] is None:
            k = ("null_key", c["section"], None)
            out[k] = out.get(k, 0) + 1
    counts = {}
    for c in ch:
        if c["user_id"] is not None:
            k = (c["section"], c["user_id"])
            counts[k] = counts.get(k, 0) + 1
    for (s, u), n in counts.items():
        if n > 1:
            out[("duplicate_key", s, u)] = n
    for c in ch:
        if not c["has_field"] or c["field"] is None:
            k = ("null_section", c["section"], c["user_id"])
            out[k] = out.get(k, 0) + 1
    return out


def consent_withdrawals(rows):
    ch = [c for c in section_changes(rows) if c["section"] == "privacy" and c["op"] != "d"
          and c["is_obj"] and c["user_id"] is not None]
    per = {}
    for c in ch:
        f = c["field"]
        if isinstance(f, str):
            f, ok = loads(f)
            if not ok:
                continue
        if not isinstance(f, dict):
            continue
        elig = f.get("gdpr_consent") is True and f.get("marketing_consent") is True
        per.setdefault(c["user_id"], []).append((c["lsn"], elig, c["ts"]))
    out = {}
    for u, vs in per.items():
        vs.sort()
        for (l0, e0, _), (l1, e1, ts) in zip(vs, vs[1:]):
            if e0 and not e1:
                out[l1] = (u, ts)
    return out


def profile_addresses(profiles):
    out = {}
    for r in profiles:
        v, ok = loads(r["profile"])
        if ok and isinstance(v, dict) and isinstance(v.get("address"), str):
            out[r["user_id"]] = v["address"]
    return out


def postcode_exact(address, idx):
    parts = address.split(", ")
    if len(parts) != 3:
        return "UNKNOWN"
    k = parts[0].lower() + "," + parts[1].lower() + "," + parts[2].lower()
    return idx[k][0] if k in idx else "UNKNOWN"


def orphan_sections(tables):
    have = {}
    for s, rows in tables.items():
        for r in rows:
            have.setdefault(r["user_id"], set()).add(s)
    return {u: sorted(s) for u, s in have.items() if "profile" not in s}


def section_merge(profiles, rows):
    best = {}
    seen = set()
    for r in rows:
        src = r["source"]
        if src["schema"] != "public" or src["table"] != "user_privacy" or r["op"] == "d":
            continue
        a, ok = loads(r["after_json"])
        if not ok:
            continue
        k, kok = loads(r["key_json"])
        uid = exact(a.get("user_id")) if isinstance(a, dict) else None
        if uid is None and kok and isinstance(k, dict):
            uid = exact(k.get("user_id"))
        if uid is None:
            continue
        if uid not in best or best[uid][0] < r["lsn"]:
            best[uid] = (r["lsn"], a)
        seen.add(r["lsn"])
    out = {}
    for p in profiles:
        u = p["user_id"]
        if u not in best:
            out[u] = (False, None)
            continue
        a = best[u][1]
        if not isinstance(a, dict) or "privacy" not in a:
            out[u] = (True, a)
            continue
        f = a["privacy"]
        if isinstance(f, str):
            v, ok = loads(f)
            out[u] = (True, v if ok else f)
        else:
            out[u] = (True, f)
    return out


# ---------------------------------------------------------------- contracts

DT_RE = re.compile(r"(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](\d{2}):(\d{2}))")


def real_date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def date_time(s):
    m = DT_RE.fullmatch(s)
    if not m or not real_date(m.group(1)):
        return False
    if int(m.group(2)) > 23 or int(m.group(3)) > 59 or int(m.group(4)) > 59:
        return False
    if m.group(6) != "Z" and (int(m.group(7)) > 23 or int(m.group(8)) > 59):
        return False
    return True


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def violations(section, text):
    v, ok = loads(text)
    if not ok or not isinstance(v, dict):
        return ["not_object"]
    codes = set()

    def req(*fs):
        for f in fs:
            if f not in v:
                codes.add(f"missing:{f}")

    def typ(f, pred):
        if f in v and not pred(v[f]):
            codes.add(f"type:{f}")

    def s(x):
        return isinstance(x, str)

    if section == "profile":
        req("id", "full_name", "email")
        for f in ("id", "name", "email", "dob", "phone", "address"):
            typ(f, s)
        if s(v.get("email")) and not re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", v["email"]):
            codes.add("format:email")
        if s(v.get("dob")) and not real_date(v["dob"]):
            codes.add("format:dob")
    elif section == "preferences":
        req("language", "timezone")
        typ("language", s)
        typ("timezone", s)
        if s(v.get("language")) and v["language"] not in ("en", "fr", "de", "es"):
            codes.add("enum:language")
        for f, allowed in (("notification_channels", ("email", "sms", "push")),
                           ("notification_time", ("morning", "daytime", "evening", "night"))):
            typ(f, lambda x: isinstance(x, list))
            if isinstance(v.get(f), list) and not all(s(i) and i in allowed for i in v[f]):
                codes.add(f"enum:{f}")
    elif section == "privacy":
        req("gdpr_consent", "consent_timestamp")
        typ("gdpr_consent", lambda x: isinstance(x, bool))
        typ("marketing_consent", lambda x: isinstance(x, bool))
        typ("consent_timestamp", s)
        if s(v.get("consent_timestamp")) and not date_time(v["consent_timestamp"]):
            codes.add("format:consent_timestamp")
    else:
        req("kyc_status", "last_checked")
        typ("kyc_status", s)
        if s(v.get("kyc_status")) and v["kyc_status"] not in ("pending", "verified", "failed"):
            codes.add("enum:kyc_status")
        typ("aml_score", is_num)
        if is_num(v.get("aml_score")) and not 0 <= v["aml_score"] <= 100:
            codes.add("range:aml_score")
        typ("last_checked", s)
        if s(v.get("last_checked")) and not date_time(v["last_checked"]):
            codes.add("format:last_checked")
    return sorted(codes)


# ---------------------------------------------------------------- activity

def clean_type(t):
    return t.strip().lower() if t is not None else None


def dedupe_activity(rows):
    seen, out = set(), []
    for r in rows:
        if r["activity_id"] in seen:
            continue
        seen.add(r["activity_id"])
        out.append(r)
    return out


def login_counts(rows):
    out = {}
    for r in dedupe_activity(rows):
        if r["user_id"] is not None and clean_type(r["activity_type"]) == "login":
            out[r["user_id"]] = out.get(r["user_id"], 0) + 1
    return out


def active_by_timezone(rows, prefs, start, end):
    users = {r["user_id"] for r in rows if r["user_id"] is not None and start <= r["occurred_at"] < end}
    tz = {}
    for p in prefs:
        v, ok = loads(p["preferences"])
        t = v.get("timezone") if ok and isinstance(v, dict) else None
        tz[p["user_id"]] = t if isinstance(t, str) else None
    out = {}
    for u in users:
        k = tz.get(u)
        out[k] = out.get(k, 0) + 1
    return out


def conversion(rows):
    d = dedupe_activity(rows)
    com = sum(1 for r in d if clean_type(r["activity_type"]) == "checkout_completed")
    ini = sum(1 for r in d if clean_type(r["activity_type"]) == "checkout_initiated")
    return com, ini


# ---------------------------------------------------------------- events

def events(rows):
    """Accepted messages {(topic, partition, offset): (user_id text, sections)} and rejects."""
    seen = set()
    acc, rej = {}, {}
    for r in rows:
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        v, ok = loads(r["msg_value"])
        if r["msg_value"] is None:
            rej[k] = "tombstone"
            continue
        if not ok or not isinstance(v, dict):
            rej[k] = "bad_json"
            continue
        if v.get("user_id") is None:
            rej[k] = "no_user_id"
            continue
        u = v["user_id"]
        uid = u if isinstance(u, str) else json.dumps(u)
        secs = {}
        for s in SECTIONS:
            f = v.get(s)
            if f is None:
                secs[s] = None
            elif isinstance(f, str):
                pv, pok = loads(f)
                secs[s] = pv if pok else f
            else:
                secs[s] = f
        acc[k] = dict(user_id=uid, version=r["kafka_offset"], ts=r["kafka_ts"], **secs)
    return acc, rej


def latest_events(rows):
    acc, _ = events(rows)
    best = {}
    for e in acc.values():
        if e["user_id"] not in best or best[e["user_id"]]["version"] < e["version"]:
            best[e["user_id"]] = e
    return best


# ---------------------------------------------------------------- wide rows

WIDE = ("profile", "preferences", "auth", "privacy", "compliance", "internal_metadata")


def wide_state(rows, with_deletes=True, before=None):
    per = {}
    for r in rows:
        if before is None or r["write_ts"] < before:
            per.setdefault(r["user_id"], []).append(r)
    out = {}
    for u, ws in per.items():
        deletes = [r["write_ts"] for r in ws if with_deletes and r["operation"] == "row_delete"]
        ws = [r for r in ws if r["operation"] in ("update", "insert") and (not deletes or r["write_ts"] > max(deletes))]
        if not ws:
            continue
        state = {}
        for c in WIDE:
            # At the same time a value beats a clearing, and the greater text a smaller one.
            said = [(r["write_ts"], False, "") if c in (r["deleted_columns"] or []) else (r["write_ts"], True, r[c])
                    for r in ws if c in (r["deleted_columns"] or []) or r[c] is not None]
            state[c] = max(said)[2] if said and max(said)[1] else None
        out[u] = dict(state, last_write_ts=max(r["write_ts"] for r in ws))
    return out


# ---------------------------------------------------------------- marketing

def consent_instant(v):
    if not isinstance(v, str) or not DT_RE.fullmatch(v) or not date_time(v):
        return None
    s = v.replace("Z", "+00:00")
    t = dt.datetime.fromisoformat(s)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def jtext(v):
    """A present JSON value as text: strings as is, others as JSON."""
    return v if isinstance(v, str) else json.dumps(v)


def marketing(rec):
    prof = rec["profile"] if isinstance(rec["profile"], dict) else {}
    prefs = rec["preferences"] if isinstance(rec["preferences"], dict) else {}
    priv = rec["privacy"] if isinstance(rec["privacy"], dict) else {}
    nt = prefs.get("notification_time")
    elig = priv.get("gdpr_consent") is True and priv.get("marketing_consent") is True
    email = prof.get("email")
    return dict(
        email=None if email is None else jtext(email),
        notification_time=",".join(x if isinstance(x, str) else json.dumps(x) for x in nt
                                   if x is not None) if isinstance(nt, list) else None,
        marketing_consent=jtext(priv["marketing_consent"]) if "marketing_consent" in priv else None,
        eligibleAt=consent_instant(priv.get("consent_timestamp")) if elig else None)


def campaign(rec):
    m = marketing(rec)
    prefs = rec["preferences"] if isinstance(rec["preferences"], dict) else {}
    priv = rec["privacy"] if isinstance(rec["privacy"], dict) else {}
    nt = prefs.get("notification_time")
    first = nt[0] if isinstance(nt, list) and nt else None
    mc = priv.get("marketing_consent")
    lang = prefs.get("language")
    seg = (lang + "_" + first if m["eligibleAt"] is not None and isinstance(lang, str)
           and isinstance(first, str) else None)
    return dict(email=m["email"], preferredTime=None if first is None else jtext(first),
                marketingConsent=mc if isinstance(mc, bool) else None,
                campaignSegment=seg, eligibleAt=m["eligibleAt"])


# ---------------------------------------------------------------- linked accounts

def link_clusters(profiles):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    users = set()
    for p in profiles:
        v, ok = loads(p["profile"])
        if not ok or not isinstance(v, dict) or p["user_id"] is None:
            continue
        u = ("u", p["user_id"])
        e, ph = v.get("email"), v.get("phone")
        if isinstance(e, str) and "@" in e.strip().lower():
            users.add(u)
            union(u, ("e", e.strip().lower()))
        if isinstance(ph, str):
            digits = "".join(ch for ch in ph if ch.isdigit() and ch.isascii())
            if len(digits) >= 7:
                users.add(u)
                union(u, ("p", digits))
    comp = {}
    for u in users:
        comp.setdefault(find(u), []).append(u[1])
    out = {}
    for members in comp.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def privacy_versions(rows):
    out = []
    for c in section_changes(rows):
        if c["section"] != "privacy" or c["op"] == "d" or not c["is_obj"] or c["user_id"] is None:
            continue
        f = c["field"]
        if isinstance(f, str):
            f, ok = loads(f)
            if not ok:
                continue
        if isinstance(f, dict):
            out.append((c["user_id"], c["lsn"], c["ts"],
                        f.get("gdpr_consent") is True and f.get("marketing_consent") is True))
    return out


def consent_history(rows):
    per = {}
    for u, lsn, ts, e in privacy_versions(rows):
        per.setdefault(u, []).append((lsn, ts, e))
    for c in section_changes(rows):
        if c["section"] == "privacy" and c["op"] == "d" and c["user_id"] is not None:
            per.setdefault(c["user_id"], []).append((c["lsn"], c["ts"], None))
    out = {}
    for u, vs in per.items():
        vs.sort(key=lambda v: v[0])
        for i, (lsn, ts, e) in enumerate(vs):
            if e is not None:
                out[lsn] = (u, ts, vs[i + 1][1] if i + 1 < len(vs) else None, e)
    return out


def section_freshness_users(rows):
    latest = {}
    for c in accepted(section_changes(rows)):
        k = (c["user_id"], c["section"])
        if k not in latest or latest[k][0] < c["lsn"]:
            latest[k] = (c["lsn"], c["ts"])
    counts = {}
    for (u, s) in latest:
        counts[s] = counts.get(s, 0) + 1
    return counts
