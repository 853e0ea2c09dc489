"""Region spellings that must be repaired before region names are compared."""

from __future__ import annotations

# Mis-decoded region names of the crop files, each mapped to its correct spelling. The names were
# written as Mac Roman bytes and read as Windows-1252: é became U+017D and è became U+008F.
CROP_FILE_REGION_FIXES = {
    "KŽdougou": "Kédougou",
    "SŽdhiou": "Sédhiou",
    "Thi\u008fs": "Thiès",
}

# Region keys of the climate document written without accents, with their accented names.
CLIMATE_REGION_ACCENTS = {
    "Kedougou": "Kédougou",
    "Sedhiou": "Sédhiou",
    "Thies": "Thiès",
}

# The fourteen regions of the daily price calendar, spelled as the daily tables spell them.
CALENDAR_REGIONS = (
    "Dakar",
    "Diourbel",
    "Fatick",
    "Kaffrine",
    "Kaolack",
    "Kedougou",
    "Kolda",
    "Louga",
    "Matam",
    "Saint-Louis",
    "Sedhiou",
    "Tambacounda",
    "Thies",
    "Ziguinchor",
)

# The crops priced in the daily market table.
CALENDAR_CROPS = ("riz", "mais", "arachide", "mil", "tomate", "oignon")
