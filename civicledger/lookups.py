"""Fixed lookup values the jobs use by default.

Every job takes these as parameters, so a caller can pass other values; the
defaults below are the vocabularies of the municipal sources the library reads.
"""

from __future__ import annotations

from typing import NamedTuple

# Top-level custom budget groups: bare group name -> category code (codes are text).
TOP_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("Administració financera i tributària", "0"),
    ("Administració general", "1"),
    ("Altres", "2"),
    ("Aportació EPE TCM", "3"),
    ("Aportació PUMSA", "4"),
    ("Atenció als ciutadans", "5"),
    ("Comerç, turisme i empresa", "6"),
    ("Comunicació", "7"),
    ("Cultura", "8"),
    ("Deute públic", "9"),
    ("Enllumenat públic", "10"),
    ("Ensenyament", "11"),
    ("Esport", "12"),
    ("Foment de l'ocupació", "13"),
    ("Fons de contingència", "14"),
    ("Habitatge, urbanisme i vies públiques", "15"),
    ("Ingressos genèrics", "16"),
    ("Medi ambient, jardins i sanejament", "17"),
    ("Participació ciutadana", "18"),
    ("Protecció i promoció social", "19"),
    ("Recollida, tractament brossa i neteja viària", "20"),
    ("Salubritat Pública", "21"),
    ("Seguretat i protecció civil", "22"),
    ("Transport públic", "23"),
    ("Òrgans de govern", "24"),
    ("Aportació Tecnocampus", "25"),
)

# Ledger label columns per classification area, in the order rows are read.
AREA_COLUMNS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("custom", ("PROGRAMA", "SUBPROGRAMA", "PRJNOM", "PARCLSFUN_GRP")),
    ("economic", ("PARCAPITOL", "PARCLSECO_2D", "PARCLSECO_3D", "PARCLSECO")),
    ("functional", ("PARCLSFUN_1D", "PARCLSFUN_2D", "PARCLSFUN")),
)

LABEL_COLUMNS: tuple[str, ...] = tuple(c for _, cols in AREA_COLUMNS for c in cols)

# Ledger side text -> budget kind.
KINDS: tuple[tuple[str, str], ...] = (("Despeses", "expense"), ("Ingressos", "income"))

# Accounting stages that feed each phase.
EXECUTED_STAGES: tuple[tuple[str, str], ...] = (
    ("expense", "Obligaciones Reconocidas"),
    ("income", "Derechos Reconocidos Netos"),
)
UPDATED_STAGE = "Presupuesto Actual"

# Budget years whose planned amount is IMPASSIG_V3; other years use IMPASSIG_V4.
PLANNED_V3_YEARS: tuple[int, ...] = (2025, 2026)

# Invoice month tokens, January to December, Catalan then English (case-sensitive).
MONTHS_CA: tuple[str, ...] = (
    "GEN.", "FEBR.", "MARÇ", "ABR.", "MAIG", "JUNY", "JUL.", "AG.", "SET.", "OCT.", "NOV.", "DES.",
)
MONTHS_EN: tuple[str, ...] = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)

# Invoice states that are not loaded (exact match, no stripping).
SKIPPED_INVOICE_STATES: tuple[str, ...] = (
    "Abonament compensat",
    "Proposta pagament",
    "Retornada a proveïdor",
)

# Phrases that ledger exports wrap in unescaped double quotes.
LEDGER_QUOTED_PHRASES: tuple[str, ...] = (
    "Nits de Ponent",
    "Barri viu, barri net",
    "Ciutat Amable",
    "Mercat del Turó",
)

# Strategic plans: quarter labels and follow-up states as printed in digests.
QUARTER_LABELS: tuple[tuple[str, str], ...] = (
    ("1er Trimestre", "1 Trim"),
    ("2on Trimestre", "2 Trim"),
    ("3er Trimestre", "3 Trim"),
    ("4rt Trimestre", "4 Trim"),
)
QUARTER_STATES: tuple[tuple[str, str], ...] = (
    ("EVOLUCIONA", "Evoluciona adequadament"),
    ("SENSE", "Sense informació"),
    ("RETARD", "Retard/Dificultats"),
    ("DIFICULTATS", "Greus dificultats"),
)

# Strategic plans: date labels -> output column.
PLAN_DATE_LABELS: tuple[tuple[str, str], ...] = (
    ("Data inici prevista", "custom_field_date_data_inici_prevista"),
    ("Data final prevista", "custom_field_date_data_final_prevista"),
    ("Data inici real", "starts_at"),
    ("Data final real", "ends_at"),
)

# Vocabulary-like and plain text fields copied onto plan projects.
PLAN_VOCABULARY_FIELDS: tuple[str, ...] = ("l_valoracions", "nom_responsable", "NomOUAct")
PLAN_STRING_FIELDS: tuple[str, ...] = ("codi", "descripcio")


class PlanType(NamedTuple):
    """How strategic plans of one type are published."""

    name: str
    level: str  # of its projects, where the nodes don't tell
    reset: bool  # whether projects missing from the source are dropped
    vocabulary_fields: tuple[str, ...] = PLAN_VOCABULARY_FIELDS
    string_fields: tuple[str, ...] = PLAN_STRING_FIELDS
    extractors: tuple[str, ...] = ("dates", "quarters", "comments")


PLAN_TYPES: tuple[PlanType, ...] = (
    PlanType("PAM", "7", True),
    PlanType("urban_agenda_2030", "4", False),
)
PLAN_VOCABULARY_DEFAULT = "Indeterminat"

# Investment projects: source key -> portal field uid, in map order.
INVESTMENT_KEY_MAP: tuple[tuple[str, str], ...] = (
    ("id", "external_id"),
    ("descripcio_projecte", "descripcio-projecte"),
    ("imagen_principal", "imagen-principal"),
    ("tipus_projecte", "tipus-projecte"),
    ("nom_projecte", "nom-projecte"),
    ("import_licitacio", "import"),
    ("import_liquidacio", "import-liquidacio"),
    ("import_adjudicacio", "import-adjudicacio"),
    ("imagenes_i_documents", "imagenes-i-documents"),
    ("tasques", "tasques"),
    ("wkt", "wkt"),
    ("nom_servei_responsable", "nom-servei-responsable"),
    ("estat", "estat"),
    ("data_inici", "data-inici"),
    ("data_fin", "data-fin"),
    ("data_adjudicacio", "data-adjudicacio"),
    ("data_inici_redaccio", "data-inici-redaccio"),
    ("data_fi_redaccio", "data-fi-redaccio"),
    ("adjudicatari", "adjudicatari"),
    ("data_final", "data-final"),
    ("adreca", "adreca"),
    ("notes", "notes"),
    ("documents", "documents"),
    ("imagenes", "imagenes-i-documents"),
    ("partida", "partida"),
    ("any_partida", "any-partida"),
    ("any_estat", "any-estat"),
    ("element", "element"),
    ("nom_servei_gestor", "nom-servei-gestor"),
    ("tipus", "tipus"),
    ("import", "import-main"),
    ("financament", "financament"),
    ("data_aprovacio", "data-aprovacio"),
    ("data_inici_obra", "data-inici-obra"),
    ("data_final_obra", "data-final-obra"),
    ("zones", "zones"),
    ("consells_territorials", "consells-territorials"),
    ("any_pla_inversions", "any-pla-inversions"),
    ("estats", "estats"),
    ("import_adjudicacio_ambiva", "import-adjudicacio-ambiva"),
    ("import_licitacio_ambiva", "import-licitacio-ambiva"),
    ("import_liquidacio_ambiva", "import-liquidacio-ambiva"),
)


# Investment projects: exact value replacements per field uid (value -> replacement, None = null).
INVESTMENT_VALUE_RULES: tuple[tuple[str, str, str | None], ...] = (
    ("estat", "-", "Creat"),
    ("wkt", "POINT( )", None),
)

# Index fields that override the detail record.
INDEX_EXTRA_FIELDS: tuple[str, ...] = (
    "element", "import", "tipus", "tipus_projecte", "nom_servei_gestor",
)

# Attachment lists: key -> collection, in gallery order.
ATTACHMENT_LISTS: tuple[tuple[str, str], ...] = (
    ("imagen_principal", "gallery"),
    ("imagenes_i_documents", "gallery"),
    ("imagenes", "gallery"),
    ("documents", "documents"),
)

# Field uids that are filled by other steps rather than from a source key.
DERIVED_FIELD_UIDS: tuple[str, ...] = (
    "gallery", "documents", "budget", "tipus-projecte-tipus-concatenation",
)
