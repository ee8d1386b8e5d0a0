"""Domain values, generation weights and defaults of the banking data set."""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2026, 4, 30)
SEED = 42
ID_PREFIX = "BANK"

# Customer segments and their generation weights.
SEGMENTS = ["Retail", "PYME", "Corporativo", "Premium"]
SEGMENT_WEIGHTS = [0.55, 0.25, 0.10, 0.10]

# Risk profiles, weights and the credit score range [lo, hi) of each.
RISK_PROFILES = ["A", "B", "C", "D", "E"]
RISK_WEIGHTS = [0.30, 0.35, 0.20, 0.10, 0.05]
RISK_SCORE_RANGE = {"A": (720, 850), "B": (620, 720), "C": (520, 620), "D": (420, 520), "E": (300, 420)}

# Know-your-customer statuses and weights.
KYC_STATUSES = ["Vigente", "Vencido", "Pendiente"]
KYC_WEIGHTS = [0.80, 0.12, 0.08]

# Transaction categories and weights.
TRANSACTION_TYPES = ["Débito", "Crédito", "Transferencia", "Pago"]
CHANNELS = ["Sucursal", "App", "ATM", "Web", "Corresponsal"]
CHANNEL_WEIGHTS = [0.25, 0.35, 0.18, 0.15, 0.07]
PRODUCTS = ["Cuenta_Ahorros", "Cuenta_Corriente", "Tarjeta_Credito", "Deposito_Plazo"]
TX_STATUSES = ["Aprobada", "Rechazada", "Pendiente"]
TX_STATUS_WEIGHTS = [0.88, 0.08, 0.04]
CURRENCY = "USD"
APPROVED = "Aprobada"

# Branch types, weights and regions.
BRANCH_TYPES = ["Sucursal", "Agencia", "Corresponsal", "Digital"]
BRANCH_TYPE_WEIGHTS = [0.40, 0.30, 0.20, 0.10]
REGIONS = ["Norte", "Centro", "Sur", "Capital"]

# Relationship manager names; the generator appends " ({country code})".
MANAGERS = ["Ana Torres", "Luis Mena", "Carla Ruiz", "Jorge Pino", "Sofía Vega", "Diego Paz"]

# Activity per segment: active days per 30 and base transaction amount; other values use the defaults.
ACTIVE_DAYS_PER_30 = {"Retail": 8.0, "PYME": 15.0, "Corporativo": 25.0, "Premium": 12.0}
DEFAULT_ACTIVE_DAYS = 8.0
BASE_AMOUNT = {"Retail": 350.0, "PYME": 5000.0, "Corporativo": 50000.0, "Premium": 8000.0}
DEFAULT_BASE_AMOUNT = 350.0
DEFAULT_MULTIPLIER = 1.0
AMOUNT_SIGMA = 0.6

# Loan products: weight, terms in months, amount range [lo, hi) and rate range [lo, hi).
LOAN_PRODUCTS = ["Consumo", "Hipoteca", "Vehiculo", "Comercial", "Tarjeta"]
LOAN_PRODUCT_WEIGHTS = [0.38, 0.22, 0.18, 0.14, 0.08]
LOAN_TERMS = {
    "Consumo": [12, 24, 36, 48, 60],
    "Hipoteca": [120, 180, 240, 300],
    "Vehiculo": [24, 36, 48, 60],
    "Comercial": [12, 24, 36],
    "Tarjeta": [12],
}
LOAN_AMOUNT_RANGE = {
    "Consumo": (2000.0, 25000.0),
    "Hipoteca": (40000.0, 250000.0),
    "Vehiculo": (8000.0, 45000.0),
    "Comercial": (10000.0, 500000.0),
    "Tarjeta": (500.0, 10000.0),
}
LOAN_RATE_RANGE = {
    "Consumo": (0.14, 0.32),
    "Hipoteca": (0.08, 0.15),
    "Vehiculo": (0.10, 0.20),
    "Comercial": (0.10, 0.25),
    "Tarjeta": (0.24, 0.48),
}
LOAN_UNIT_USD = 25000.0

# Arrears bucket weights by borrower risk: Al_Dia, 1-30, 31-60, 61-90, Mayor_90.
BUCKET_WEIGHTS_BY_RISK = {
    "A": [0.90, 0.06, 0.025, 0.010, 0.005],
    "B": [0.82, 0.10, 0.045, 0.025, 0.010],
    "C": [0.65, 0.16, 0.090, 0.065, 0.035],
    "D": [0.42, 0.22, 0.160, 0.120, 0.080],
    "E": [0.20, 0.18, 0.160, 0.180, 0.280],
}
DEFAULT_RISK = "B"
# Days past due range [lo, hi) and loan status of each bucket.
BUCKET_DAYS = {"Al_Dia": (0, 1), "1-30": (1, 30), "31-60": (31, 60), "61-90": (61, 90), "Mayor_90": (91, 730)}
BUCKET_STATUS = {"Al_Dia": "Vigente", "1-30": "Vigente", "31-60": "Vencido", "61-90": "Vencido", "Mayor_90": "Castigado"}

# Daily KPI month factors, January to December.
MONTH_FACTORS = [0.95, 0.90, 0.97, 1.00, 1.02, 1.00, 1.03, 1.01, 0.98, 1.00, 1.04, 1.08]

# Time spans of the generated facts.
TX_START, TX_END = dt.date(2025, 1, 1), dt.date(2026, 4, 30)
KPI_START, KPI_END = dt.date(2024, 1, 1), dt.date(2026, 4, 30)
CUSTOMER_SINCE, CUSTOMER_SPAN_DAYS = dt.date(2010, 1, 1), 5110
LOAN_SINCE, LOAN_SPAN_DAYS = dt.date(2020, 1, 1), 1825
TX_CUSTOMER_SAMPLE = 600

# Data-quality thresholds.
SCORE_MIN, SCORE_MAX = 300, 850
EXCESS_BALANCE_FACTOR = 1.2
GROWTH_SENTINEL = 999.99
UNKNOWN_COUNTRY = "DESCONOCIDO"
