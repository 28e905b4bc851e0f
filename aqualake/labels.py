"""Label values and domain constants used in query results.

These are the utility's own Turkish labels; they are part of the results, so
they are kept verbatim. Pass other values to the functions that take them.
"""

# Month names, January to December.
MONTH_NAMES = (
    "Ocak", "Şubat", "Mart", "Nisan", "Mayıs", "Haziran",
    "Temmuz", "Ağustos", "Eylül", "Ekim", "Kasım", "Aralık",
)

# Meteorological seasons: winter (Dec-Feb), spring (Mar-May), summer (Jun-Aug), autumn (Sep-Nov).
WINTER, SPRING, SUMMER, AUTUMN = "Kış", "İlkbahar", "Yaz", "Sonbahar"

# Season of each month, January to December.
SEASON_OF_MONTH = (
    WINTER, WINTER, SPRING, SPRING, SPRING, SUMMER,
    SUMMER, SUMMER, AUTUMN, AUTUMN, AUTUMN, WINTER,
)

# Multiplicative seasonal factor of consumption, January to December.
SEASONAL_FACTORS = (0.8, 0.8, 0.9, 1.0, 1.1, 1.4, 1.6, 1.5, 1.2, 1.0, 0.9, 0.85)

# Anomaly labels: high consumption, low consumption.
HIGH_CONSUMPTION = "Yüksek Tüketim"
LOW_CONSUMPTION = "Düşük Tüketim"

# Tariffs: residential, commercial, government.
TARIFFS = ("Konut", "Ticari", "Resmi")

# Meter types: mechanical, smart.
METER_TYPES = ("Mekanik", "Akıllı")

# Fault statuses: open (the declared default), closed, ongoing.
STATUS_OPEN = "Açık"
STATUS_CLOSED = "Kapalı"
STATUS_ONGOING = "Devam Ediyor"
FAULT_STATUSES = (STATUS_OPEN, STATUS_CLOSED, STATUS_ONGOING)
