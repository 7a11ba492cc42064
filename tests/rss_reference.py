"""Brute-force RSS reference: parse documents one by one with the Python standard library."""
import re, datetime as dt
import xml.etree.ElementTree as ET
from zoneinfo import ZoneInfo

MONTHS = ["Jan","Feb","Mar","Apr","May","Jun","Jul","Aug","Sep","Oct","Nov","Dec"]
PAT = re.compile(r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{2}):(\d{2}):(\d{2})\s+([+-]\d{4}|GMT|UT)\s*$")

def parse_date(text, zone="UTC"):
    if text is None: return None
    m = PAT.match(text)
    if not m: return None
    d, mon, y, hh, mi, ss, z = m.groups()
    mon = mon.capitalize()
    if mon not in MONTHS: return None
    try:
        local = dt.datetime(int(y), MONTHS.index(mon)+1, int(d), int(hh), int(mi), int(ss))
    except ValueError:
        return None
    off = 0 if z in ("GMT","UT") else (1 if z[0]=="+" else -1)*(int(z[1:3])*60+int(z[3:5]))
    utc = local - dt.timedelta(minutes=off)
    if zone == "UTC": return utc
    return utc.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(zone)).replace(tzinfo=None)

def status(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed"
    return "ok" if root.tag == "rss" else "not_rss"

def items(xml):
    root = ET.fromstring(xml)
    ch = root.find("channel")
    return [] if ch is None else ch.findall("item")

def text(el, tag):
    e = el.find(tag)
    return None if e is None else (e.text if e.text is not None else "")
