"""A small dataset covering a wide range of edge cases and data quality problems.

All data, including the deliberately corrupted text, is synthetic. The tables are skewed: one
process code, one unit, one URL and one duplicated row each make up a large share of their table.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tendermill.schema import (
    CLEANED_HEADER,
    FACT_TABLE,
    FACT_SOURCE_COLUMNS,
    FLAG_COLUMNS,
    MODALITY_TABLE,
    SOURCE_HEADER,
    STAGING_TABLE,
    STATUS_TABLE,
    UNIT_TABLE,
)
from tendermill.sources.dataset import (
    CLEANED_ARCHIVE,
    EXPORT_TABLE,
    EXPORT_ARCHIVE,
    CHANGE_FEED_TABLE,
    FX_RATES_TABLE,
)

WHITESPACE_PADDING = [
    " ",
    "\t",
    "\n",
    "\r\n",
    "\xa0",
    "\u2003",
    "\u3000 ",
    "\x1f",
    "\x85",
]
MISSING_VALUE_TOKENS = [
    None,
    None,
    "",
    " ",
    "NA",
    "N/A",
    "nan",
    "null",
    "#N/A N/A",
    "na",
    "No especificado",
]
UNIT_NAMES = [
    "Alcaldía",
    "alcaldía",
    "Zona  Franca",
    "zona franca",
    "Ñame",
    "～",
    "😀",
    "Otra",
]
MODALITY_NAMES = [
    "Pedido Directo Simplificado",
    "Cotización Abreviada",
    "Subasta",
    "SUBASTA",
]
STATUS_NAMES = ["Abierto", "ABIERTO", "Anulado", "Cerrado", "Desconocido"]
TITLES = [
    "Compra de gasas",
    'Tubo de 12" y "codos"',
    "a,b\nc\n\nd",
    '"',
    '""',
    "ruta\\",
    '\\"x',
    "#1",
    '"entre comillas"',
    "uno\r\ndos",
    "uno\rdos",
    "fin,",
    "\u200bancho cero",
    "😀 " * 900,
]
EDGE_CASE_AMOUNTS = [
    "0",
    "-0",
    "-0.001",
    "0.005",
    "1.005",
    "2.675",
    "1e3",
    "1E-2",
    "+5.",
    ".5",
    "-12",
    "1,000",
    "45d",
    "0x1p3",
    "NaN",
    "inf",
    "-Infinity",
    "100000000000",
    "99999999999.999",
    "3e20",
    "1e",
    "١٢",
    "5e8",
    "999999999999",
    "1.00499999999999999999",
]
EDGE_CASE_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-1-5",
    "05/01/2024",
    "0000-01-01",
    "2024-06-30 23:59:59",
    "2024-06-30 24:00:00",
    "2024-06-30T10:00:00",
    "2024-06-30 10:00",
    "0001-01-01",
    "1582-10-10",
]
EDGE_CASE_UNIT_CODES = [
    "1.0",
    "001",
    "+2",
    "3.",
    "-4",
    "1.5",
    "1e1",
    "s/c",
    str(2**63 - 1),
    str(2**63),
]
FLAG_VALUES = [
    "SI",
    "Sí",
    "sí",
    "NO",
    "No",
    "no",
    "no",
    "SI\u0301",
    "tal vez",
    "ß",
    *"abcdefghijk",
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, alternatives: list, probability: float = 0.15):
        return self.choice(alternatives) if self.random() < probability else default

    def text(self, default: str, max_length: int = 255):
        boundary_values = ["😀" * max_length, "x" * (max_length + 1)]
        return self.mostly(
            self.mostly(default, MISSING_VALUE_TOKENS, 0.1), boundary_values, 0.01
        )

    def padded(self, text):
        if text is None:
            return None
        return (
            self.mostly("", WHITESPACE_PADDING, 0.05)
            + text
            + self.mostly("", WHITESPACE_PADDING, 0.05)
        )

    def day(self) -> date:
        return date(2022, 11, 1) + timedelta(days=self.randrange(1000))

    def amount(self) -> Decimal:
        return Decimal(
            self.mostly(int(self.lognormvariate(12, 3)), [10_000], 0.3)
        ).scaleb(-2)

    def shared_text(self) -> dict:
        return {
            "codigo_proceso": self.text(
                self.mostly(f"P-{self.randrange(150)}", ["HOT"], 0.35)
            ),
            "unidad_compra": self.text(
                self.mostly(f"U {self.randrange(999)}", UNIT_NAMES), 500
            ),
            "modalidad": self.text(self.choice(MODALITY_NAMES)),
            "tipo_excepcion": self.text(self.choice(["Ninguna", "Urgencia"]), 500),
            "caratula": self.text(self.choice(TITLES)),
            "estado_proceso": self.text(self.choice(STATUS_NAMES)),
            "moneda": self.text(
                self.mostly("DOP", ["USD", "USD", "EUR", "dop", "GBP"], 0.3), 50
            ),
            "hora_publicacion": self.text("08:00", 50),
            "objeto_proceso": self.text(self.choice(["Suministros", "Obras"])),
            "decreto_presidencial": self.text(None),
            "url": self.text(
                self.mostly(f"link/{self.randrange(900)}", ["link/hot"], 0.1)
            ),
        }

    def raw_row(self) -> dict:
        row = self.shared_text() | {
            "codigo_unidad_compra": self.mostly(
                str(self.randrange(1, 9)), EDGE_CASE_UNIT_CODES + MISSING_VALUE_TOKENS
            ),
            "monto_estimado": self.mostly(
                str(self.amount()), EDGE_CASE_AMOUNTS + MISSING_VALUE_TOKENS, 0.3
            ),
            "fecha_publicacion": self.mostly(
                str(self.day()), EDGE_CASE_DATES + MISSING_VALUE_TOKENS, 0.2
            ),
            **{
                name: self.mostly(self.choice(FLAG_VALUES), MISSING_VALUE_TOKENS)
                for name in FLAG_COLUMNS
            },
        }
        return {name: self.padded(row[name]) for name in SOURCE_HEADER}

    def cleaned_row(self) -> dict:
        flags = {
            name: self.choice(["True", "False", "", "true", " True"])
            for name in FLAG_COLUMNS
        }
        date_parts = {"pub_year": "2024", "pub_month": "5.0", "pub_quarter": "2"}
        edge_cases = ["", "x", str(2**31), "3\n"]
        return (
            self.raw_row()
            | flags
            | {
                name: self.mostly(value, edge_cases)
                for name, value in date_parts.items()
            }
        )

    def staging_row(self) -> dict:
        pub_date = self.mostly(self.day(), [None], 0.05)
        return self.shared_text() | {
            "codigo_unidad_compra": self.mostly(
                self.randrange(1, 40), [1, 1, 1, 2, None], 0.5
            ),
            "monto_estimado": self.mostly(
                self.amount(), [None, Decimal(0), Decimal("-0.25")]
            ),
            "fecha_publicacion": pub_date,
            **{name: self.choice([True, False, False, None]) for name in FLAG_COLUMNS},
            "pub_year": self.mostly(pub_date and pub_date.year, [None], 0.03),
            "pub_month": self.mostly(pub_date and pub_date.month, [None, 77], 0.03),
            "pub_quarter": self.mostly(
                pub_date and (pub_date.month + 2) // 3, [None], 0.03
            ),
        }

    def fact_row(self) -> dict:
        staging_row = self.staging_row()
        return {
            name: staging_row[source] for name, source in FACT_SOURCE_COLUMNS.items()
        } | {
            "process_code": staging_row["codigo_proceso"] or "",
            "unit_key": self.mostly(
                self.randrange(101, 115), [101, 101, 101, 999, None], 0.5
            ),
            "modality_key": self.mostly(self.randrange(1, 7), [99, None]),
            "status_key": self.mostly(self.randrange(1, 5), [99, None]),
        }

    def update(self, update_id: int) -> dict:
        # The range spans the start of daylight saving time in New York on 8 March 2026.
        changed_at = datetime(2026, 3, 6) + timedelta(minutes=30 * self.randrange(200))
        delay_hours = self.choice([0, 1, 6, 24, 24 + 1 / 3600, 500])
        timestamps = {
            "changed_at": changed_at,
            "exported_at": changed_at + timedelta(hours=delay_hours),
        }
        return {"update_id": update_id} | timestamps | self.raw_row()

    def with_copies(self, rows: list) -> list:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def archive(self, header: dict, make_row) -> list[tuple]:
        columns = list(header.values())
        layouts = [
            columns,
            self.sample(columns, len(columns)),
            [*columns[:3], "NOTA, INTERNA", *columns[3:], "url"],
            [*columns, columns[0]],
            columns[2:],
            [name.lower() for name in columns],
            [f" {columns[0]}", *columns[1:]],
            columns,
            columns,
        ]
        records = []
        for file_id, layout in enumerate(layouts, -1):
            quoting = csv.QUOTE_ALL if file_id % 3 == 0 else csv.QUOTE_MINIMAL
            lines = [
                ("\ufeff" if file_id < 1 else "") + _format_csv_record(layout, quoting)
            ]
            for _ in range(0 if file_id == 6 else 40):
                row = {header[name]: value for name, value in make_row().items()}
                fields = [row.pop(name, "otra") for name in layout]
                fields = self.mostly(
                    fields, [fields[:-1], fields[:9], [*fields, ""], [*fields, "más"]]
                )
                lines.append(
                    self.mostly(
                        _format_csv_record(fields, quoting), ["", " ", '""'], 0.05
                    )
                )
            records += [
                (file_id, 3 * index + 1, line) for index, line in enumerate(lines)
            ]
        self.shuffle(records)
        return records


def _format_csv_record(fields: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    generator = _EdgeCaseGenerator(seed)
    facts = generator.with_copies([generator.fact_row() for _ in range(600)])
    rate_dates = [generator.day() for _ in range(12)]
    return {
        EXPORT_TABLE: generator.with_copies([generator.raw_row() for _ in range(600)]),
        EXPORT_ARCHIVE: generator.archive(SOURCE_HEADER, generator.raw_row),
        CLEANED_ARCHIVE: generator.archive(CLEANED_HEADER, generator.cleaned_row),
        STAGING_TABLE: generator.with_copies(
            [generator.staging_row() for _ in range(300)]
        ),
        FACT_TABLE: [row | {"fact_id": 7 * index} for index, row in enumerate(facts)],
        UNIT_TABLE: [
            (100 + code, code, generator.choice(UNIT_NAMES))
            for code in [*range(1, 15), 77]
        ],
        MODALITY_TABLE: [
            (1, MODALITY_NAMES[0], "Ninguna"),
            (2, MODALITY_NAMES[0], "Urgencia"),
            (3, MODALITY_NAMES[1], "Ninguna"),
            (4, "Subasta", "No especificado"),
            (5, "No especificado", "Ninguna"),
            (6, MODALITY_NAMES[1], "Ninguna"),
        ],
        STATUS_TABLE: [
            (1, "Abierto"),
            (2, "Anulado"),
            (3, "Cerrado"),
            (4, "Desconocido"),
            (9, ""),
        ],
        CHANGE_FEED_TABLE: generator.with_copies(
            [
                generator.update(update_id)
                for update_id in generator.sample(range(999), 500)
            ]
        ),
        FX_RATES_TABLE: [
            (
                rate_id,
                generator.choice(["USD", "USD", "EUR", "DOP", None]),
                generator.mostly(generator.choice(rate_dates), [None]),
                generator.mostly(
                    Decimal(generator.randrange(10**8)).scaleb(-6),
                    [None, 0, -1, Decimal("0.5")],
                ),
            )
            for rate_id in range(60)
        ],
    }
