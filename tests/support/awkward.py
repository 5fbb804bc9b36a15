"""Small synthetic versions of the landed tables, built to cover edge cases.

All data is made up for the tests: names, e-mails, phones and tax ids are fictitious, and the
malformed JSON, CSV and dates are intentional. Values are sampled from small pools, so keys are
duplicated and each key column is skewed towards one hot key.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

TENANTS = ["acme", "acme", "acme", "Acme", "beta,ltda", "007", "ação/../x", ""]
TEXTS = [
    None,
    "",
    " ",
    "\xa0\t",
    "Ana",
    "Ana",
    "ana",
    "  Bruno  Lima\n",
    "Fernanda",
    "null",
    "nan",
    "a;b,c|d",
    'say "hi"',
    '"',
    "back\\slash\\",
    "line\r\nbreak\rhere\n",
    "• item • two",
    "[x]",
    "\x1funit\x00sep\x7f",
    "\N{IDEOGRAPHIC SPACE}wide\N{LINE SEPARATOR}",
    "Édson",
    "9 de julho",
    "#hash",
    "🙂 ok",
    "\N{FULLWIDTH TILDE}",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
    "d'Ávila 3.0",
    ":",
    "{x",
    "true",
    "12:",
]
NUMBER_TEXTS = [
    None,
    "",
    "n/a",
    "1,5",
    "0",
    "3",
    "-2",
    "0.7",
    "0.1",
    "0.2",
    "12.50",
    " 4",
    "1e3",
    "5.",
    "7\n",
    "1d",
]
CODES = [None, "", "1", "1", "2", "3", "4", "5", " 1", "99", "abc"]
EMAILS = [
    None,
    "",
    " ",
    "a@x.example",
    " A@X.example\xa0",
    "b@x.example",
    "c@x.example",
    "d@x.example",
    "É@x.example",
    "é@x.example",
    "sem.email@nenhum.example",
    "SEM.EMAIL@nenhum.example",
]
PHONES = [
    None,
    "",
    "none",
    "00000000000",
    "(11) 5550-0001",
    "1155500001",
    "5550002",
    "٣٣",
    "+0 55",
]
LABELS = [
    None,
    "",
    "???",
    "Profissão",
    "profissao",
    "PROFISSAO",
    "faixaDeRenda",
    "'apelidoCurto'",
    "IDExterno",
    "cep2Entrega",
    "Marca™",
    "Nº de filhos",
    " a  b\xa0c\x85d ",
    "Origem::",
    "contact_id",
    "a.b`c",
    "ﬁm",
    "🙂" * 30 + " a rather long label - with hyphens:",
]
HASH_KEYS = [
    "a" * 40,
    "b" * 40,
    "c" * 40,
    "d" * 40,
    "E" * 40,
    "plain",
    "Title",
    "",
    None,
]
DATE_TEXTS = [
    None,
    "",
    " ",
    "2024-02-29",
    "2023-02-29",
    "2024-13-01",
    "1899-12-31",
    "2100-02-29",
    "2000-02-29",
    "5/06/2024",
    " 05/06/2024 ",
    "31/02/2024",
    "12/25/2024",
    "3/1/2024",
    "3/1",
    "00/01/2024",
    "01/01/2101",
    "29/02/1900",
    "3 Jan 2024",
    "2024-1-05",
]
TIMESTAMP_TEXTS = [
    None,
    "25/12/2023 14:30:45",
    "12/25/2023 4:30:45",
    "5/6/2024 07:08:09",
    "31/02/2024 10:00:00",
    "13/13/2024 10:00:00",
    "01/02/2024 24:00:00",
    "01/02/2024 10:30",
    "01/02/2024 10:60",
    "2024-01-02 3:04:05 -0300",
    "2024-01-02 03:04:05 UTC",
    "2024-01-02T03:04:05Z",
    "2024-01-02 03:04",
    "2024-01-02T03:04:05.123456789+02:00",
    "2024-01-02 03:04 GMT",
    "2024-01-02 03:04:05 -03",
    "2024-02-30 03:04:05",
    "2024-01-02 25:04:05",
]
CELL_POOLS = {
    "integer": ["1", " 22 ", "-007", "9223372036854775807", None, "NULL", ""],
    "whole": ["12.0", "7", "7.00", "-0", "9223372036854775808", "x", "nan", None],
    "float": [
        "1.5",
        "1.2e3",
        "0.9999995",
        " -0.00000049 ",
        "0012.3456785",
        "100.0000001",
        "-2.12345649",
        "9" * 45 + ".9999999",
        "N/A",
        None,
    ],
    "money": [
        "R$ 1.234,56",
        "198.000",
        "123.56",
        "1500.00",
        "1500.",
        "1,234",
        "12,5",
        "1,2,3",
        "1.2,3,4",
        ",5",
        ".",
        ",",
        "-7",
        "abc",
        " ",
        None,
        "1,234.56",
        "1.234.567",
        ".5",
        "5,",
    ],
    "coordinate": [
        "-11.5",
        "180",
        "180,0",
        "-180.01",
        "45,25",
        "0181",
        "12",
        " 3.25 ",
        "-90.123456789",
    ],
    "boolean": ["true", "FALSE", " True ", None, "None"],
    "time": ["9:05:00", "23:59:59.5", None, "00:00:00"],
    "zone": [
        "-03:00",
        "+0200",
        "-03",
        "+01:00:00",
        "Sul/Norte",
        "-3",
        None,
        "24:00:00",
        "1e999",
    ],
    "date": DATE_TEXTS,
    "good_date": ["05/06/2024"] * 6 + ["2024-02-29", "12/25/2024", "3/1/2024", None],
    "day_first": [
        "05/06/2024",
        "31/02/2024",
        "01/02/2024 10:30",
        " 01/02/2024 23:59:60",
        "01/02/0000",
        "",
    ],
    "timestamp": TIMESTAMP_TEXTS,
    "text": [*TEXTS, "Null", " null", "NA"],
    "blank": [None, "", " ", "\xa0"],
    "null": [None],
}
LISTING_POOLS = {
    "codigo": "integer",
    "corretor_id": "whole",
    "agencia_id": "integer",
    "externo_id": "text",
    "matricula": "whole",
    "categoria": "text",
    "situacao": "boolean",
    "cidade": "text",
    "uf": "null",
    "descricao": "day_first",
    "dormitorios": "zone",
    "area": "float",
    "valor_venda": "money",
    "valor_locacao": "whole",
    "latitude": "coordinate",
    "longitude": "float",
    "aceita_permuta": "boolean",
    "data_cadastro": "good_date",
    "data_entrega": "date",
    "data_atualizacao": "day_first",
    "data_publicacao": "timestamp",
    "data_visita": "date",
    "hora_visita": "time",
    "fuso": "zone",
    "obs_interna": "null",
    "complemento": "blank",
}


class RawJson(str):
    """Pre-serialized JSON text that is emitted verbatim."""


JSON_EDGE_CASES = [
    None,
    True,
    False,
    0,
    7,
    RawJson("1.50"),
    RawJson("2E3"),
    RawJson("-0.0"),
    RawJson("4.0"),
    RawJson("1" * 30),
    [],
    {},
    [None],
    [[1, {"k": [{"id": 5}]}], []],
    {"nome": "Inner", "id": 1},
    RawJson('"\\ud83d\\ude42 \\u00e9"'),
    *TEXTS,
]
_NAMED_OBJECT = {"id": "n1", "name": " Some\tname "}
_NODE = {"id": "1", "name": "  A\x01node\n", "status": {"note": " x\r\ny "}}
_PAYMENT = {
    "id": "p1",
    "customer": {"id": "c1", "fullName": "Ana\nB"},
    "value": 10.5,
    "status": "PAID",
    "dueDate": "2024-01-02",
    "due_date": "02/01/2024",
    "Status": "x",
    "installments": RawJson("2.0"),
    "description": "one\r\ntwo",
    "note": " ",
    "split": [{"walletId": 1}],
    "split_1_wallet_id": "late",
    "tags": ["a", "b"],
    "Observação™": "ok",
    "": "unnamed",
    "'quotedKey'": 1,
    "qrCodeId": 7,
    "postalService": False,
    "tenant": "inner",
}
RECORDS = {
    "payments": _PAYMENT,
    "subscriptions": {"id": "1", "customer": "c1", "value": 5, "cycle": "WEEKLY"},
    "subscription_payments": {
        "id": "p",
        "value": 1.25,
        "status": "PAID",
        "dueDate": "2024-05-06",
    },
    "transactions": {
        "id": 1,
        "Status": "approved",
        "status": "shadow",
        "created_at": 1710036000,
        "confirmed_at": 1731380399685,
        "expires_at": "2025-01-07 10:00",
        "payment": {"Method": "pix"},
        "items": [{"name": "one", "offer": {"code": "x"}}, {"name": "two"}],
        "affiliate": None,
    },
    "pedidos": {
        "C5_NUM": "0001",
        "id": 9,
        "cabecalho": {"cliente": "Ana", "emissao": "01/02/2024"},
        "ITENS": [
            {
                "id": 1,
                "produto": {"codigo": "P1", "descricao": "d"},
                "quantidade": 2,
                "Lotes-Serie": [{"lote": "L"}],
            }
        ],
        "cobranca": {
            "parcelas": [
                {"valor": 1.5, "vencimento": "a"},
                {"valor": 2},
                {"vencimento": None},
            ]
        },
        "outra": {"parcelas": [{"id": "same table"}]},
        "Notas Fiscais": ["x", {"id": 3}],
    },
    "leads": {
        "idlead": 1,
        "nome": "Ana",
        "score": RawJson("64.0"),
        "data_cad": "2024-01-01",
        "gestor": {"nome": "G"},
        "corretor": {"nome": "['C']"},
        "situacao": {"nome": "N"},
        "renda_familiar": "3900.0",
        "profissao": ".0",
        "empreendimento": [{"nome": "E1"}, {"nome": "E2"}],
        "interacao": [{"id": 1}],
        "tarefa": [{"nome": "t", "descricao": "d"}] * 6,
        "attributes": {
            "Price": "1.234,56",
            "valorTotal": 12.5,
            "rooms": 3,
            "channel": "Site",
            "price": " ",
        },
    },
    "teams": {
        **_NODE,
        "members": [{"id": 1, "username": " u\n1", "email": "u@x.example"}],
        "user_ids": ["1", "2"],
    },
    "spaces": _NODE,
    "folders": _NODE,
    "lists": _NODE,
    "tasks": _NODE,
    "cards": {
        "id": "c",
        "title": "T",
        "current_phase": _NAMED_OBJECT,
        "assignees": [_NAMED_OBJECT],
        "labels": [_NAMED_OBJECT],
        "fields": [{**_NAMED_OBJECT, "native_value": "v", "array_value": ["a", "b"]}],
    },
    "sale_users": {
        "transaction": "TX",
        "product": {"name": "P"},
        "users": [
            {
                "role": "BUYER",
                "user": {
                    "name": "U",
                    "email": "u@x.example",
                    "address": {"city": "C"},
                    "documents": [
                        {"type": kind, "value": "12"}
                        for kind in ("CPF", "CPF", "CNPJ", "cpf", "RG")
                    ],
                },
            }
        ],
    },
    "atendimentos": {
        "codigo": 1,
        "finalidade": 1,
        "situacao": RawJson("0.0"),
        "fase": 6,
        "lead": {"nome": "L"},
        "imoveisnegocio": [{"valorcomissao": 1.5}, {"valorcomissao": 2}],
        "atividades": [
            {"tipo": "a", "data": "d"},
            [{"tipo": "b"}, [{"tipo": "too deep"}]],
        ],
    },
    "clientes": {
        "IdCliente": 1,
        "CPFTitular": "000",
        "DataCadastro": "16/12/2024 11:19:53",
    },
    "proprietarios": {
        "nome": "O",
        "Nome": "shadow",
        "extra": [{"a": 1}],
        "proprietarios_beneficiarios": [
            {"nome": "B", "contratos": [{"nome": "C", "aluguel": 1.5}]}
        ],
    },
    "oportunidades": {
        "id": 1,
        "status": 2,
        "dataLimite": "2025-03-01T08:42:50.000-03:00",
        "valorTotal": 9.5,
        "extras": '{"origem": 1.50, "retorno": "2025-02-30T19:12:37"}',
    },
    "imoveis": {"Categoria": "Sala", "Cidade": "C", "ValorVenda": "1,00", "id": "old"},
    "resumo": {
        "dDataInicio": "01/01/2025",
        "dDataFim": "31/01/2025",
        "pedidoVenda": {"quantidade": 1, "total": 2.5},
        "faturamentoResumo": {"outro": 1},
        "painelNfce": {"total": 3},
        "painelCupom": None,
        "unknown": {"a": 1},
    },
    "unknown": {"id": 1},
}
RECORD_PATHS = {
    **dict.fromkeys(
        ["payments", "subscriptions", "subscription_payments", "transactions"], ["data"]
    ),
    **{
        name: [name]
        for name in ["leads", "teams", "spaces", "folders", "lists", "tasks", "cards"]
    },
    "pedidos": ["PEDIDOS"],
    "sale_users": ["items"],
    "atendimentos": ["lista"],
    "clientes": ["data", "itens"],
    "proprietarios": [],
    "oportunidades": [],
}
PAYLOAD = {
    "lead": {
        "name": "Ana",
        "score": 5,
        "optIn": True,
        "tags": ["a"],
        "none": [],
        "void": {},
    },
    "conversions": [{"form": "f", "Source": {"medium": "m"}}],
    "lead_score": 88.1,
    "answers": [[1, 2], []],
    "empty": [],
    "Lead": {"Name": "upper"},
    "": {"x": 1},
}


class TableGenerator:
    """Generates rows for every table from a single seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        def generate_rows(
            make_row, count: int, id_column: str = "row_seq"
        ) -> list[dict]:
            rows = [
                {id_column: index * 700_001 - 5, **make_row(index)}
                for index in range(count)
            ]
            return self.random.sample(rows, count)

        events = generate_rows(self.event, 250, "event_id")
        tasks = [self.task() for _ in range(120)]
        return {
            "ad_insights": generate_rows(self.ad_insight, 300),
            "search_ad_rows": generate_rows(self.search_row, 500),
            "api_pages": generate_rows(self.page, 600, "page_id"),
            "landed_files": generate_rows(self.file, 90, "file_id"),
            "deals": generate_rows(self.deal, 900),
            "deal_fragments": generate_rows(self.fragment, 300),
            "contacts": generate_rows(self.contact, 250),
            "webhook_events": events
            + self.random.choices(events, k=40)
            + events[:1] * 100,
            "listings": generate_rows(self.listing, 150),
            "task_rows": tasks + tasks[:1] * 40,
            "crm_lookups": self.lookups(),
            "crm_fields": self.fields(),
        }

    def some(self, make_item, max_size: int = 3) -> list | None:
        """Generate a list that may be null, be empty or contain nulls."""
        if self.random.random() < 0.1:
            return None
        size = self.random.randint(0, max_size)
        return [
            None if self.random.random() < 0.08 else make_item() for _ in range(size)
        ]

    def instant(self, nullable: bool = True) -> datetime | None:
        if nullable and self.random.random() < 0.15:
            return None
        day = self.pick(
            [(2023, 11, 30), (2024, 5, 31), (2024, 10, 1), (2025, 1, 31), (2025, 3, 31)]
        )
        offset = timedelta(
            hours=self.pick([0, 2, 3, 23, 24, 27]), microseconds=self.pick([0, 0, 1])
        )
        return datetime(*day, tzinfo=timezone.utc) + offset

    def ad_insight(self, index: int) -> dict:
        action_types = [
            "lead",
            "post_reaction",
            None,
            *(f"offsite_conversion.custom.{c}" for c in ("1", "2", "x.9", "")),
        ]
        days = [
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 2, 14),
            date(2025, 2, 15),
            date(2025, 4, 2),
        ]
        row = {
            "account_id": self.pick([1, 1, 2, index % 9]),
            "date_start": self.pick(days[: 3 + index // 120]),
        }
        if index % 5 == 0:
            return {**row, "campaign_name": "Ana", "spend": "3"}
        array_columns = ("actions", "action_values", "cost_per_action_type")
        return {
            **row,
            "ad_id": self.pick([None, 1, 1, 2]),
            "age": self.pick([None, "", "18-24", "18-24"]),
            "gender": self.pick([None, "f", "f", "m"]),
            **{
                name: self.pick(TEXTS[:7])
                for name in ("account_name", "ad_name", "campaign_name")
            },
            **{name: self.pick(NUMBER_TEXTS) for name in ("spend", "ctr", "frequency")},
            **{
                name: self.pick(NUMBER_TEXTS[:7])
                for name in ("impressions", "reach", "clicks")
            },
            **{
                name: self.some(lambda: self.action(action_types), 4)
                for name in array_columns
            },
        }

    def action(self, action_types: list) -> dict:
        action_type = self.pick(action_types)
        return {
            "action_type": action_type,
            "value": self.pick(
                NUMBER_TEXTS if "." in str(action_type) else NUMBER_TEXTS[:7]
            ),
        }

    def search_row(self, index: int) -> dict:
        locations = [
            None,
            "",
            "x,y",
            "a/",
            *(f"geoTargetConstants/{code}" for code in range(1, 12)),
        ]
        ratios = [
            None,
            0.0,
            2.675,
            0.12345,
            0.00005,
            -0.00001,
            1.005,
            float("nan"),
            float("inf"),
        ]
        return {
            "report": self.pick(
                [
                    "campaign",
                    "ad_group",
                    "keyword_view",
                    "search_term_view",
                    "geographic_view",
                ]
            ),
            "report_date": self.pick(
                [date(2025, 1, 1), date(2025, 1, 1), date(2025, 5, 1)]
            ),
            "account_id": self.pick([1, 1, 1, 3]),
            "campaign_id": 1,
            "campaign_name": self.pick(TEXTS[:7]),
            "channel_type": self.pick([None, "SEARCH", "SEARCH", "search", "DISPLAY"]),
            "ad_group_id": self.pick([None, 1, 1, 1, index % 7]),
            "keyword": self.pick([None, "", "casa", "Casa"]),
            "search_term": self.pick(TEXTS),
            "location_type": self.pick(
                [None, "AREA_OF_INTEREST", *["LOCATION_OF_PRESENCE"] * 4]
            ),
            "geo_city": self.pick(locations),
            "geo_region": self.pick(locations),
            "impressions": self.pick([None, 0, 5, 5]),
            "clicks": self.pick([None, 2]),
            "cost_micros": self.pick([None, 5_000, -5_000, 4_999, 2_675_000, 10**15]),
            "conversions": self.pick(ratios),
            "ctr": self.pick(ratios),
        }

    def deal(self, index: int) -> dict:
        tenant = self.pick(TENANTS)
        channel = [
            self.pick(["Site", "Site", "", "Loja", None, "7"]),
            self.pick(["1", "2.", "3.5", "4", None, " 1"]),
        ]
        sdr_values = [
            None,
            "nan",
            "[]",
            "{}",
            " { } ",
            '{"id": 1, "name": "Fr',
            '{"id": 1} x',
            "{1, 2}",
            '{"id": 1.0, "name": 5, "active_flag": "true", "z": [1], "B": null, "id": 7}',
            "{'id': True, 'name': 'None True', 'email': \"d'A\", 'active_flag': False,"
            " 'pic_hash': None}",
            "\xa0{'id': -3, 'name': 'a\\'b\\xa0\\n', 'é': {'k': 1}, 'pic_hash': ''}",
            '{"id": 1e2, "name": "\\/"}',
        ]
        options = ["1", "2", "3", "77", "1, 88", "1,x", " 5", "7,", "", None]
        return {
            "deal_id": self.pick(
                [None, 0, 1, 1, 1, index // 2, index, index * 900_001]
            ),
            "tenant": tenant,
            "title": self.pick(TEXTS),
            "status": self.pick([None, "open", "won", "won", "lost", "deleted", "Won"]),
            "amount": self.pick([None, 0.0, -5.0, 100.5, 3e6]),
            **{
                f"{name}_id": self.pick(CODES)
                for name in ("funnel", "stage", "owner", "origin")
            },
            "lost_reason_id": None if tenant == "007" else self.pick(CODES),
            "contact_id": self.pick([None, 1, 1, index % 40, index % 130]),
            **{f"{name}_time": self.instant() for name in ("add", "update", "close")},
            **dict(
                zip(
                    ("channel", "channel_id"),
                    reversed(channel) if tenant == "acme" else channel,
                )
            ),
            "sdr": self.pick(sdr_values),
            "custom_fields": self.some(
                lambda: {
                    "field_key": self.pick(HASH_KEYS),
                    "field_values": self.some(lambda: self.pick(options)),
                }
            ),
            "products_count": self.pick([None, 0, 1, 9]),
            "products": self.some(
                lambda: {
                    "product_id": index,
                    "name": self.pick(TEXTS),
                    "quantity": 2,
                    "item_price": 1.5,
                },
                7,
            ),
        }

    def fragment(self, index: int) -> dict:
        create_dates = [
            None,
            "2024-01-16T23:59:59Z",
            "2024-01-16T23:00:00-03:30",
            "2024-01-01T01:00:00+0200",
            "2025-03-31T23:59:59.999999Z",
            "2024-05-05T10:00:00.5Z",
            "2024-05-05T10:00:00.1234567Z",
            "2024-05-05T10:00:00.5-03:00",
            "2024-02-30T10:00:00Z",
            "2024-05-05",
            " 2024-05-05T10:00:00Z",
            "2024-08-05T10:00:00+23:00",
            "2024-05-05T24:00:00Z",
            "2024-09-05T10:00:00-00:30",
        ]
        pools = {
            **dict.fromkeys(
                ["deal_stage_id", "dealstage", "funnel_stage", "DealStage"],
                [*CODES, " "],
            ),
            **dict.fromkeys(
                ["utm_source", "utm_x", "UTM_y", "amount", "tenant", "a.b c", "", None],
                TEXTS[:5],
            ),
            "createdate": create_dates,
        }

        def make_property() -> dict:
            name = self.pick([*pools, "createdate"])
            return {"name": name, "value": self.pick(pools[name])}

        return {
            "object_id": self.pick([1, index % 120, index % 120]),
            "tenant": self.pick(TENANTS),
            "group_no": index % 3,
            "fetched_at": self.instant(nullable=False),
            "props": self.some(make_property, 6),
        }

    def contact(self, index: int) -> dict:
        added_dates = [
            None,
            "2024-07-01",
            "2024-06-30T23:59:59-03:00",
            "2024-07-01T00:00:00.5Z",
            "2024-08-02T10:00:00",
            "2024-09-31",
            "2024-08-02T24:00:00",
            " 2024-08-02",
            "2024-08-02 10:00:00",
            "2024-08-02\n",
        ]
        chained_emails = [
            f"chain{index // 2}@x.example",
            f"chain{index // 2 + 1}@x.example",
        ]
        is_chained = index > 170
        return {
            "contact_id": (
                1000 - index * 37 % 101
                if is_chained
                else self.pick([None, 0, 1, 1, index % 90])
            ),
            "tenant": "acme" if is_chained else self.pick(TENANTS),
            "full_name": self.pick(TEXTS),
            "cpf": self.pick(
                [
                    None,
                    "",
                    " ",
                    "000.000.000-00",
                    " 123\xa0",
                    "123",
                    "12a",
                    "-.",
                    "1 2",
                    "١٢",
                ]
            ),
            "date_added": self.pick(added_dates),
            "is_client": self.pick([None, "True", "true", "TRUE", "1", "0", " 1"]),
            "notes": self.pick([*TEXTS, "long\r\n" * 3000]),
            "emails": (
                chained_emails
                if is_chained
                else self.some(lambda: self.pick(EMAILS), 2)
            ),
            "phones": None if is_chained else self.some(self.phone, 2),
            "tags": self.some(lambda: self.pick(TEXTS), 5),
            "custom_fields": self.some(
                lambda: {"label": self.pick(LABELS), "value": self.pick(TEXTS)}, 5
            ),
        }

    def phone(self) -> dict:
        return {
            "phone": self.pick(PHONES),
            "kind": self.pick([None, "work"]),
            "has_chat": self.pick([None, True, False]),
        }

    def event(self, _: int) -> dict:
        return {
            "tenant": self.pick(TENANTS),
            "received_at": self.instant(nullable=False),
            "occurred_at": self.instant(),
            "event_type": self.pick(
                [None, "unknown", "converted", "converted", "Converted", "sale"]
            ),
            "email": self.pick(EMAILS),
            "phone": self.pick(PHONES),
            "campaign_name": self.pick(TEXTS[:8]),
            "payload": self.damaged_text(self.json(PAYLOAD)),
        }

    def listing(self, index: int) -> dict:
        cells = {
            column: self.pick(CELL_POOLS[pool])
            for column, pool in LISTING_POOLS.items()
        }
        return {"tenant": self.pick(TENANTS) if index else "lonely", **cells}

    def task(self) -> dict:
        labels = [
            None,
            "",
            "[]",
            " [] ",
            "nan",
            "NaN",
            "null",
            "[a, b]",
            "[a,,a ]",
            " [a]",
            "[[a]]",
            "b]",
            "[",
            "[a]\n",
        ]
        date_strings = [
            None,
            "nan",
            "Monday, January 6th 2025",
            "sunday, MARCH 1 2024",
            "Friday, February 30th 2024",
            "Friday, May 02nd 2024, 7:47:23 am -03:00",
            "Funday, May 2nd 2024",
            "Friday, Mai 2 2024",
            "2024-05-02",
        ]
        return {
            "task_id": self.pick(["t1", "t2", "", " t;3"]),
            "tenant": self.pick(TENANTS),
            **{name: self.pick(TEXTS) for name in ("task_name", "status", "notes")},
            "assignee": self.pick(labels + TEXTS),
            **{
                name: self.pick(labels)
                for name in ("products", "tools", "support_tools")
            },
            **{
                name: self.pick(date_strings)
                for name in ("due_date", "start_date", "date_created", "date_done")
            },
        }

    def lookups(self) -> list[dict]:
        kinds = [
            "user",
            "funnel",
            "stage",
            "origin",
            "origin_group",
            "lost_reason",
            "conversion",
        ]
        rows = [
            {
                "kind": kind,
                "code": code,
                "label": self.pick(
                    [None, "", "Shared", f"{kind} {code}", f"{kind} {code}"]
                ),
                "parent_code": self.pick([None, "1", "1", "1", "99"]),
                "order_nr": self.pick([None, 1, 1, 2, 5]),
                "active": self.pick([None, True, True, False]),
                "probability": self.pick([None, 0.5]),
                "is_closed": self.pick([None, True]),
            }
            for kind in kinds
            for code in ["1", "2", "3", "4", "5", "10", "11"]
        ]
        locations = [
            None,
            "",
            "Brazil",
            "State of Rio, Brazil",
            "State ofX,Brazil",
            " Lima ,\xa0Peru",
            "A,State of B,C",
            "A,B,C,D",
            ",,",
            "N/A,S,N/A",
        ]
        rows += [
            {"kind": "geo", "code": str(n), "label": label, "active": True}
            for n, label in enumerate(locations, 1)
        ]
        rows += [{"kind": "geo", "code": "11", "label": "Retired", "active": False}]
        return rows + [
            {"kind": "tenant", "code": code, "label": label}
            for code, label in [
                ("acme", "Acme Inc"),
                ("beta,ltda", None),
                ("no,pages", None),
            ]
        ]

    def fields(self) -> list[dict]:
        def make_option() -> dict:
            return {
                "id": self.pick([None, "", "1", "2", "3"]),
                "label": self.pick(LABELS[:8]),
            }

        keys = [
            (entity, key)
            for entity in ("deal", "person", "product")
            for key in HASH_KEYS[:3] + ["plain"]
        ]
        return [
            {
                "field_id": 123456780 + index * 7 % 12,
                "entity": entity,
                "field_key": key,
                "field_name": self.pick(["Título", "titulo", "Title", "Valor!", "???"]),
                "field_type": self.pick(
                    ["enum", "set", "status", "varchar_options", "varchar"]
                ),
                "edit_flag": self.pick([None, True, True, False]),
                "field_options": self.some(make_option, 5),
            }
            for index, (entity, key) in enumerate(keys)
        ]

    def json(self, value: object, damage: float = 0.08) -> str:
        """Serialize to JSON, randomly dropping or duplicating members and injecting edge cases."""
        if self.random.random() < damage:
            value, damage = self.pick(JSON_EDGE_CASES), 0
        if isinstance(value, dict):
            members = [item for item in value.items() if self.random.random() >= damage]
            if members and self.random.random() < damage:
                members.insert(0, (self.pick(members)[0], "overwritten"))
            serialized = (
                f"{json.dumps(key)} : {self.json(item, damage)}"
                for key, item in members
            )
            return "{" + ", ".join(serialized) + "}"
        if isinstance(value, list):
            repeats = self.pick([0, 1, 1, 1, 2]) if damage else 1
            return (
                "["
                + ",".join(self.json(item, damage) for item in value * repeats)
                + "]"
            )
        return (
            value
            if isinstance(value, RawJson)
            else json.dumps(value, ensure_ascii=self.pick([True, False]))
        )

    def damaged_text(self, text: str) -> str | None:
        corrupt = [
            None,
            "",
            "<html>",
            "null",
            "[]",
            "{}",
            '"text"',
            text[:-3],
            text + "x",
            text + "]",
            f"{text},{text}",
        ]
        return (
            self.pick(corrupt)
            if self.random.random() < 0.12
            else self.pick([text, f" {text}\n"])
        )

    def page(self, index: int) -> dict:
        endpoint = list(RECORDS)[index % len(RECORDS)]
        template = RECORDS[endpoint]
        records = []
        for _ in range(self.random.randint(0, 4)):
            record = (
                {**template, "id": self.pick([1, "1", "2", "3"])}
                if "id" in template
                else template
            )
            records.append(RawJson(self.json(record)))
        body: object = records
        for key in reversed(RECORD_PATHS.get(endpoint, ["data"])):
            body = {
                "totalCount": self.pick([0, 3, 25, 25, -1, "5", 2.5]),
                "limit": self.pick([10, 10, 10, 0]),
                key: body,
            }
        if endpoint == "imoveis":
            body = {**dict(zip(["12", "007", "1a", "٣"], records)), "total": 4, "": {}}
        text = (
            self.json(template) if endpoint == "resumo" else self.json(body, damage=0)
        )
        return {
            "run_id": self.pick([1, index % 45]),
            "tenant": self.pick(TENANTS) if index % 97 else f"rare {index}",
            "endpoint": endpoint,
            "parent_id": self.pick([None, "", "1", "1", "2", "3"]),
            "page_no": self.pick([1, 1, 2, 3, 9]),
            "fetched_at": self.instant(nullable=False),
            "http_status": self.pick([None, 500, *[200] * 12]),
            "elapsed_ms": self.pick([None, 250, 2**31 - 1]),
            "body": self.damaged_text(text),
        }

    def file(self, index: int) -> dict:
        folders = [
            "reservas",
            "recebimentos",
            "dump",
            "chamados",
            "produtos",
            "Other Folder/..",
        ]
        folder = folders[index % len(folders)]
        delimiter = {"dump": "\t", "chamados": ",", "produtos": "|"}.get(folder, ";")
        edge_cases = [
            "",
            " ",
            "NULL",
            "null",
            "7.0",
            "x\ry",
            'in"side',
            f'"a{delimiter}""b""\r\n  c"',
            '"q"tail"',
            '""',
            "é\xa0",
        ]
        receipt_pools = [
            ["1", "-2", "", "9" * 20],
            ["Ana", *edge_cases],
            ["1.5", "-3", "1.5", "", "1e3"],
            ["2024-02-29", "2024-02-29", "", "2023-02-29"],
            ["true", "FALSE", "", "true", " true"],
        ]
        names = self.random.sample(["a", "A", "b", "b", "", "c.d", "vazio"], 4)
        header = (
            self.random.sample(["inteiro", *names], 5)
            if index % 4
            else ["inteiro", *names]
        )
        pools = (
            receipt_pools
            if folder == "recebimentos"
            else [{"vazio": ["", " "]}.get(name, edge_cases) for name in header]
        )
        lines = [delimiter.join(header)]
        for _ in range(self.pick([0, 3, 8, 30])):
            fields = [self.pick(pool) for pool in pools] + ["surplus"]
            lines.append(delimiter.join(fields[: self.pick([0, 1, 3, 6, *[5] * 8])]))
        content = self.pick(["\n", "\r\n"]).join(lines) + self.pick(
            ["", "\n", "\r\n\r\n", "\r", '\n"open\nend']
        )
        if index % 17 == 0:
            folder = self.pick([folder, "hollow"])
            content = self.pick(["", "\n"])
        return {"folder": folder, "file_name": f"{index}.csv", "content": content}
