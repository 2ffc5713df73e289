"""Declared primary key, not-null, type and foreign key constraints. The files enforce none of them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from ledgerstar.layouts import ACCOUNTS, ARTICLES, CATALOGUE, FAMILIES, HEADERS, LINES


@dataclass(frozen=True)
class TableModel:
    """Constraints declared for a table.

    ``key``: primary key columns, implicitly non-nullable. ``required``: other non-nullable columns.
    ``types``: each column's maximum string length, or the type it must parse as, such as ``amount``.
    ``references``: foreign key targets, as ``table.column``, or just ``table`` if the column names match.
    """

    key: Sequence[str] = ()
    required: Sequence[str] = ()
    types: Mapping[str, int | str] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)

    @property
    def not_null(self) -> list[str]:
        return list(dict.fromkeys([*self.key, *self.required]))

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.not_null, *self.types, *self.references]))

    def parent_of(self, column: str) -> tuple[str, str]:
        parent_table, _, parent_column = self.references[column].partition(".")
        return parent_table, parent_column or column


# Table models by table name. Each may also be a dictionary with the same fields, e.g. parsed from JSON.
Model = Mapping[str, TableModel | Mapping]


def parse_table_models(model: Model) -> dict[str, TableModel]:
    return {
        name: spec if isinstance(spec, TableModel) else TableModel(**spec)
        for name, spec in model.items()
    }


ERP_MODEL = {
    FAMILIES: TableModel(
        key=["fa_codefamille"],
        required=["fa_intitule"],
        types={"fa_codefamille": 50, "fa_central": 50, "fa_intitule": 255},
    ),
    ARTICLES: TableModel(
        key=["ar_ref"],
        types={"ar_ref": 50, "ar_design": 255, "fa_codefamille": 50},
        references={"fa_codefamille": FAMILIES},
    ),
    ACCOUNTS: TableModel(key=["ct_num"], types={"ct_num": 50, "ct_intitule": 255}),
    LINES: TableModel(
        key=["dl_no"],
        types={
            "ac_refclient": 255,
            "af_reffourniss": 50,
            "ar_ref": 50,
            "ct_num": 50,
            "dl_datebl": "time",
            "dl_design": 255,
            "dl_montantht": "amount",
            "dl_piecebc": 50,
            "dl_piecebl": 50,
            "dl_prixunitaire": "amount",
            "dl_qte": "amount",
            "do_date": "time",
        },
        references={
            "ar_ref": ARTICLES,
            "ct_num": ACCOUNTS,
            "af_reffourniss": CATALOGUE,
        },
    ),
    CATALOGUE: TableModel(
        key=["af_reffourniss"],
        types={"af_reffourniss": 50, "ar_ref": 50},
        references={"ar_ref": ARTICLES},
    ),
}

# Constraints for payments due, stock and customer prices, which are still CSV files.
FILES_MODEL = {
    "F_DOCREGL": TableModel(
        key=["DR_NO"],
        required=["DO_PIECE", "DR_MONTANT"],
        types={
            "DR_NO": "integer",
            "DR_DATE": "time",
            "DR_MONTANT": "amount",
            "DR_LIBELLE": 16,
        },
        references={"DO_PIECE": HEADERS},
    ),
    "F_ARTSTOCK": TableModel(
        key=["AR_REF", "DE_NO"],
        required=["CBMODIFICATION"],
        types={"CBMODIFICATION": "time"},
        references={"AR_REF": ARTICLES},
    ),
    "F_ARTCLIENT": TableModel(
        key=["AR_REF", "CT_NUM"], references={"AR_REF": ARTICLES, "CT_NUM": ACCOUNTS}
    ),
}
