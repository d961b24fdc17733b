"""Reference data for trip records. Dashboards filter on these exact Spanish labels."""

UNKNOWN_VENDOR = -1
UNKNOWN_PAYMENT = -1
CARD = 1
CASH = 2
NO_CHARGE = 3
DISPUTE = 4
OTHER_PAYMENT = 5

# Zones 1 to 263 are geographic zones; 264 is the sentinel for an unrecorded zone.
FIRST_PLACE, LAST_PLACE = 1, 263
UNKNOWN_ZONE = 264
UNKNOWN_BOROUGH = "Unknown"
UNKNOWN_REGION = "Desconocido"

# Meter vendors: id, name, description.
VENDORS = (
    (-1, "Desconocido", "Proveedor no registrado o nulo en origen"),
    (1, "Creative Mobile Technologies", "CMT — proveedor autorizado TLC NYC"),
    (2, "VeriFone Inc.", "VTS — proveedor autorizado TLC NYC"),
    (3, "Otro proveedor A", "Proveedor menor autorizado TLC NYC"),
    (4, "Otro proveedor B", "Proveedor menor autorizado TLC NYC"),
)

# Payment types: id, code, description, whether tips are recorded, whether it is digital.
PAYMENTS = (
    (-1, "UNK", "Desconocido", False, False),
    (1, "CRD", "Tarjeta de credito", True, True),
    (2, "CSH", "Efectivo", False, False),
    (3, "NOC", "Sin cargo", False, True),
    (4, "DIS", "Disputa", False, True),
    (5, "OTH", "Otro", False, False),
)

# Maps uppercased payment labels in GPS-layout files to payment ids.
PAYMENT_WORDS = {
    "CREDIT": CARD,
    "CREDIT CARD": CARD,
    "CASH": CASH,
    "NO CHARGE": NO_CHARGE,
    "DISPUTE": DISPUTE,
}

# Abbreviations and numeric codes that occur in those files but are not in the standard mapping.
PAYMENT_SHORTHANDS = {
    "CRD": CARD,
    "1": CARD,
    "CSH": CASH,
    "2": CASH,
    "NOC": NO_CHARGE,
    "3": NO_CHARGE,
    "DIS": DISPUTE,
    "4": DISPUTE,
}

# Maps each borough to its reporting region.
BOROUGH_REGIONS = {
    "Manhattan": "Manhattan",
    "Brooklyn": "Outer Boroughs",
    "Queens": "Outer Boroughs",
    "Bronx": "Outer Boroughs",
    "Staten Island": "Outer Boroughs",
    "EWR": "Airports",
}
