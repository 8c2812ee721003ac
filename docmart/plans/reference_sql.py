"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each ``*_SQL`` constant is one ``SELECT`` over the collections registered as
views under their own names (``peticions``, ``avances``, ...). The shared
fragments restate the rules in plain SQL: date and time parsing, id
normalisation, and the version-guarded merge written as a step-by-step
recursive fold over each key's copies (a brute-force statement of the rule
that the Spark jobs compute with aggregations).
"""

from __future__ import annotations


def parse_ts(x: str) -> str:
    """Raw date text to a UTC timestamp, NULL when it does not parse."""
    iso = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
           r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
    zone = f"regexp_extract({x}, ':[0-9.:]+(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$', 1)"
    minutes = (f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
               f"(CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + coalesce(try_cast(substr(replace({zone}, ':', ''), 4, 2) AS INTEGER), 0)) END)")
    local = f"try_cast(replace(regexp_extract({x}, '^([0-9-]+[T ][0-9:.]+)', 1), 'T', ' ') AS TIMESTAMP)"
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({x}, '[0-9]{{8}}') THEN try_strptime({x}, '%Y%m%d') "
            f"WHEN regexp_full_match({x}, '{iso}') THEN {local} - to_minutes({minutes}) END)")


def parse_tod(x: str) -> str:
    """Trimmed H:M[:S] text to HH:MM:SS when in range, else NULL."""
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    pat = "([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2}))?"
    h = f"CAST(regexp_extract({t}, '^{pat}$', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({t}, '^{pat}$', 2) AS INTEGER)"
    s = f"coalesce(try_cast(nullif(regexp_extract({t}, '^{pat}$', 4), '') AS INTEGER), 0)"
    return (f"(CASE WHEN regexp_full_match({t}, '{pat}') AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END)")


def norm_id(x: str) -> str:
    """``{"$oid": "X"}`` text to ``X``."""
    return (f"(CASE WHEN regexp_full_match({x}, '\\{{\\s*\"\\$oid\"\\s*:\\s*\"([^\"]*)\"\\s*\\}}') "
            f"THEN regexp_extract({x}, '\"\\$oid\"\\s*:\\s*\"([^\"]*)\"', 1) ELSE {x} END)")


def id_list(x: str) -> str:
    return f"coalesce(array_to_string(list_filter({x}, lambda e: e IS NOT NULL), ','), '')"


def attr_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(left({x}, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(left({x}, 10), '%Y-%m-%d') AS DATE) END)")


STAGED_REQUESTS = f"""staged_requests AS (
  SELECT _id, numero, caratula, {parse_ts('fecha')} AS fecha, {parse_tod('hora')} AS hora,
    {parse_ts('fechaIngreso')} AS fechaIngreso, {norm_id('estado')} AS estado_id,
    {parse_ts('fechaUltimoAvance')} AS fechaUltimoAvance, lugar.nombre AS lugar, {norm_id('area')} AS area_id,
    {norm_id('canal')} AS canal_id, urgencia, {norm_id('tipo')} AS subtipo_id, lugar.detalle AS lugar_detalle,
    {norm_id('lugar.tipo')} AS tipolugar_id, {id_list('afectadas')} AS afectadas_ids,
    {id_list('responsables')} AS responsables_ids, {norm_id('solicitante')} AS solicitante_id,
    {norm_id('usuario')} AS usuario_id, updatedAt AS mongo_updated_at, createdAt AS mongo_created_at, extraido_en
  FROM peticions)"""

STAGED_ENTRIES = f"""staged_entries AS (
  SELECT _id, estado, {parse_ts('fecha')} AS fecha, {norm_id('usuario')} AS usuario_id,
    {norm_id('peticion')} AS solicitud_id, descripcion,
    CAST(coalesce(len(metadatos), 0) AS VARCHAR) AS cantidad_metadatos, extraido_en
  FROM avances)"""

STAGED_AFFECTED = """staged_affected AS (
  SELECT _id, tipoIdentificacionId, identificacion, domicilio.provincia AS provincia,
    domicilio.localidad AS localidad, domicilio.direccion AS direccion, infoDemografica.generoId AS generoId,
    infoDemografica.edad AS edad, infoDemografica.nacionalidad AS nacionalidad,
    infoDemografica.ocupacion AS ocupacion, infoDemografica._id AS infoDemograficaId, nombre, apellido,
    updatedAt AS mongo_updated_at, createdAt AS mongo_created_at, extraido_en
  FROM personaafectadas)"""

STAGED_RESPONSIBLE = """staged_responsible AS (
  SELECT _id, tipoIdentificacion, identificacion, enActividad, enServicio, agrupamiento AS agrupamiento_id,
    updatedAt AS mongo_updated_at, createdAt AS mongo_created_at, nombre, apellido, extraido_en
  FROM personaresponsables)"""

STAGED_APPLICANTS = """staged_applicants AS (
  SELECT _id, caracter, caracterId, tipoIdentificacion, tipoIdentificacionId, identificacion, entidadJuridicaId,
    "__t" AS tipoSolicitante, updatedAt AS mongo_updated_at, createdAt AS mongo_created_at, extraido_en
  FROM solicitantes)"""

REQUEST_COLUMNS = ["_id", "numero", "caratula", "fecha", "hora", "fechaIngreso", "estado_id", "fechaUltimoAvance",
                   "lugar", "area_id", "canal_id", "urgencia", "subtipo_id", "lugar_detalle", "tipolugar_id",
                   "afectadas_ids", "responsables_ids", "solicitante_id", "usuario_id", "mongo_updated_at",
                   "mongo_created_at"]
ENTRY_COLUMNS = ["_id", "estado", "fecha", "usuario_id", "solicitud_id", "descripcion", "cantidad_metadatos"]
AFFECTED_COLUMNS = ["_id", "tipoIdentificacionId", "identificacion", "provincia", "localidad", "direccion",
                    "generoId", "edad", "nacionalidad", "ocupacion", "infoDemograficaId", "nombre", "apellido",
                    "mongo_updated_at", "mongo_created_at"]
RESPONSIBLE_COLUMNS = ["_id", "tipoIdentificacion", "identificacion", "enActividad", "enServicio", "agrupamiento_id",
                       "mongo_updated_at", "mongo_created_at", "nombre", "apellido"]
APPLICANT_COLUMNS = ["_id", "caracter", "caracterId", "tipoIdentificacion", "tipoIdentificacionId", "identificacion",
                     "entidadJuridicaId", "tipoSolicitante", "mongo_updated_at", "mongo_created_at"]


def guarded_fold(name: str, staged: str, columns: list[str]) -> str:
    """``name`` AS the table after applying each key's copies one by one with the version guard."""
    packed = ", ".join(f"{c} := {c}" for c in columns)
    return f"""{name}_steps AS (
  SELECT _id, mongo_updated_at AS v, struct_pack({packed}) AS s,
    row_number() OVER (PARTITION BY _id ORDER BY extraido_en) AS rn
  FROM (SELECT DISTINCT * FROM {staged})),
{name}_fold AS (
  SELECT _id, rn, v, s FROM {name}_steps WHERE rn = 1
  UNION ALL
  SELECT n._id, n.rn,
    CASE WHEN f.v IS NOT NULL AND n.v IS NOT NULL AND f.v <> n.v THEN n.v ELSE f.v END,
    CASE WHEN f.v IS NOT NULL AND n.v IS NOT NULL AND f.v <> n.v THEN n.s ELSE f.s END
  FROM {name}_fold f JOIN {name}_steps n ON n._id = f._id AND n.rn = f.rn + 1),
{name} AS (
  SELECT unnest(s) FROM {name}_fold
  QUALIFY rn = max(rn) OVER (PARTITION BY _id))"""


def latest_wins(name: str, staged: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""{name} AS (
  SELECT {cols} FROM {staged} QUALIFY row_number() OVER (PARTITION BY _id ORDER BY extraido_en DESC) = 1)"""


CURRENT_REQUESTS = guarded_fold("cur_requests", "staged_requests", REQUEST_COLUMNS)
CURRENT_ENTRIES = latest_wins("cur_entries", "staged_entries", ENTRY_COLUMNS)
CURRENT_AFFECTED = guarded_fold("cur_affected", "staged_affected", AFFECTED_COLUMNS)
CURRENT_RESPONSIBLE = guarded_fold("cur_responsible", "staged_responsible", RESPONSIBLE_COLUMNS)
CURRENT_APPLICANTS = guarded_fold("cur_applicants", "staged_applicants", APPLICANT_COLUMNS)


def attributes_cte(name: str, source: str, parent: str) -> str:
    """Attribute rows keyed by (parent, pos), from the latest copy holding each key."""
    return f"""{name} AS (
  SELECT {parent}, pos, _id, tipometadato_id, detalle, fecha FROM (
    SELECT p._id AS {parent}, CAST(u.i - 1 AS INTEGER) AS pos, p.extraido_en,
      p.metadatos[u.i]._id AS _id, p.metadatos[u.i].tipo AS tipometadato_id,
      p.metadatos[u.i].detalle AS detalle, {attr_date('p.metadatos[u.i].fecha')} AS fecha
    FROM {source} p, (SELECT unnest(range(1, 10001)) AS i) u
    WHERE u.i <= len(p.metadatos) AND p.metadatos[u.i] IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY {parent}, pos ORDER BY extraido_en DESC) = 1)"""


ENTRY_ATTRIBUTES = attributes_cte("entry_attrs", "avances", "avance_id")
REQUEST_ATTRIBUTES = attributes_cte("request_attrs", "peticions", "solicitud_id")


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n"


def _select(columns: list[str], source: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {source}"


STAGE_REQUESTS_SQL = with_ctes(STAGED_REQUESTS) + "SELECT * FROM staged_requests"
STAGE_PROGRESS_ENTRIES_SQL = with_ctes(STAGED_ENTRIES) + "SELECT * FROM staged_entries"
STAGE_AFFECTED_PERSONS_SQL = with_ctes(STAGED_AFFECTED) + "SELECT * FROM staged_affected"
STAGE_RESPONSIBLE_PERSONS_SQL = with_ctes(STAGED_RESPONSIBLE) + "SELECT * FROM staged_responsible"
STAGE_APPLICANTS_SQL = with_ctes(STAGED_APPLICANTS) + "SELECT * FROM staged_applicants"

LOAD_REQUESTS_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS) + _select(REQUEST_COLUMNS, "cur_requests")
LOAD_PROGRESS_ENTRIES_SQL = with_ctes(STAGED_ENTRIES, CURRENT_ENTRIES) + "SELECT * FROM cur_entries"
LOAD_AFFECTED_PERSONS_SQL = with_ctes(STAGED_AFFECTED, CURRENT_AFFECTED) + _select(AFFECTED_COLUMNS, "cur_affected")
LOAD_RESPONSIBLE_PERSONS_SQL = (with_ctes(STAGED_RESPONSIBLE, CURRENT_RESPONSIBLE)
                                + _select(RESPONSIBLE_COLUMNS, "cur_responsible"))
LOAD_APPLICANTS_SQL = with_ctes(STAGED_APPLICANTS, CURRENT_APPLICANTS) + _select(APPLICANT_COLUMNS, "cur_applicants")
LOAD_ENTRY_ATTRIBUTES_SQL = with_ctes(ENTRY_ATTRIBUTES) + "SELECT * FROM entry_attrs"
LOAD_REQUEST_ATTRIBUTES_SQL = with_ctes(REQUEST_ATTRIBUTES) + "SELECT * FROM request_attrs"

EXTRACT_ALL_COLLECTIONS_SQL = """
SELECT 'peticions' AS coleccion, count(*) AS filas FROM peticions
UNION ALL SELECT 'avances', count(*) FROM avances
UNION ALL SELECT 'personaafectadas', count(*) FROM personaafectadas
UNION ALL SELECT 'personaresponsables', count(*) FROM personaresponsables
UNION ALL SELECT 'solicitantes', count(*) FROM solicitantes"""

LOAD_COUNTS_SQL = """
SELECT coleccion, corrida, count(*) AS filas FROM (
  SELECT 'peticions' AS coleccion, CAST(extraido_en AS DATE) AS corrida FROM peticions
  UNION ALL SELECT 'avances', CAST(extraido_en AS DATE) FROM avances
  UNION ALL SELECT 'personaafectadas', CAST(extraido_en AS DATE) FROM personaafectadas
  UNION ALL SELECT 'personaresponsables', CAST(extraido_en AS DATE) FROM personaresponsables
  UNION ALL SELECT 'solicitantes', CAST(extraido_en AS DATE) FROM solicitantes)
GROUP BY ALL"""

SCAN_DOCUMENTS_SQL = """
SELECT _id, area, estado, updatedAt FROM peticions WHERE updatedAt >= TIMESTAMP '2025-06-01 00:00:00'"""


def _failures(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS tabla, '{col}' AS columna, count({col}) AS valores, "
            f"count(*) FILTER (WHERE {col} IS NOT NULL AND {parse_ts(col)} IS NULL) AS fallidos FROM {table}")


DATE_PARSE_FAILURES_SQL = "\nUNION ALL ".join([
    _failures("peticions", "fecha"), _failures("peticions", "fechaIngreso"),
    _failures("peticions", "fechaUltimoAvance"), _failures("avances", "fecha")])


def band(x: str, bands: list[tuple[int, int | None, str]]) -> str:
    whens = " ".join(
        f"WHEN CAST({x} AS INTEGER) BETWEEN {lo} AND {hi} THEN '{label}'" if hi is not None
        else f"WHEN CAST({x} AS INTEGER) >= {lo} THEN '{label}'" for lo, hi, label in bands)
    return (f"(CASE WHEN contains({x}, 'mes') THEN '{bands[0][2]}' "
            f"WHEN {x} IS NULL OR NOT regexp_full_match({x}, '[0-9]+') OR try_cast({x} AS INTEGER) IS NULL "
            f"THEN 'Sin completar' {whens} ELSE 'Sin completar' END)")


ADULT = [(0, 17, "Menor de 18"), (18, 25, "De 18 a 25"), (26, 50, "De 26 a 50"), (51, None, "Mayores a 51")]
CHILD = [(0, 6, "Menor de 6"), (7, 12, "De 7 a 12"), (13, 18, "De 13 a 18"), (19, 25, "De 19 a 25"),
         (26, 50, "De 26 a 50"), (51, None, "Mayores a 51")]

AGE_BANDS_SQL = with_ctes(STAGED_AFFECTED, CURRENT_AFFECTED) + f"""
SELECT _id, edad, {band('edad', ADULT)} AS rango_etario, {band('edad', CHILD)} AS rango_etario_infantil
FROM cur_affected"""

PIECES = """pieces_{f} AS (
  SELECT DISTINCT r._id AS request_id, p.piece AS person_id,
    (CASE WHEN contains(r.{f}, ',') THEN 2 ELSE 1 END) AS n
  FROM cur_requests r, unnest(list_filter(string_split(r.{f}, ','), lambda x: x <> '')) AS p(piece)),
chosen_{f} AS (
  SELECT person_id, request_id, requests FROM (
    SELECT person_id, request_id, count(*) OVER (PARTITION BY person_id) AS requests,
      row_number() OVER (PARTITION BY person_id ORDER BY (n >= 2) DESC, request_id DESC) AS k
    FROM pieces_{f}) WHERE k = 1)"""

CATALOG = "(SELECT _id, nombre FROM catalogos WHERE coleccion = '{c}')"

LINKED_AFFECTED = f"""linked_affected AS (
  SELECT a.*, c.request_id AS solicitud_id,
    CASE WHEN ti._id IS NOT NULL THEN ti.nombre END AS tipoidentificacion,
    CASE WHEN ti._id IS NOT NULL THEN g.nombre END AS genero,
    {band('a.edad', ADULT)} AS rango_etario, {band('a.edad', CHILD)} AS rango_etario_infantil
  FROM cur_affected a
  LEFT JOIN chosen_afectadas_ids c ON c.person_id = a._id
  LEFT JOIN {CATALOG.format(c='tipoidentificacions')} ti ON ti._id = a.tipoIdentificacionId
  LEFT JOIN {CATALOG.format(c='generos')} g ON g._id = a.generoId)"""

LINK_PEOPLE_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_AFFECTED, CURRENT_AFFECTED, STAGED_RESPONSIBLE, CURRENT_RESPONSIBLE,
    PIECES.format(f="afectadas_ids"), PIECES.format(f="responsables_ids"), LINKED_AFFECTED) + """
SELECT 'afectada' AS tabla, _id, solicitud_id, tipoidentificacion, genero, rango_etario, rango_etario_infantil
FROM linked_affected
UNION ALL
SELECT 'responsable', r._id, c.request_id, NULL, NULL, NULL, NULL
FROM cur_responsible r LEFT JOIN chosen_responsables_ids c ON c.person_id = r._id"""

CONTESTED_PERSONS_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, PIECES.format(f="afectadas_ids")) + """
SELECT person_id AS persona_id, requests AS solicitudes, request_id AS elegida
FROM chosen_afectadas_ids WHERE requests >= 2"""

PERSONS_WITHOUT_REQUEST_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_AFFECTED, CURRENT_AFFECTED, PIECES.format(f="afectadas_ids")) + """
SELECT _id, identificacion, nombre, apellido, mongo_created_at FROM cur_affected
WHERE _id NOT IN (SELECT person_id FROM pieces_afectadas_ids)"""

BACKLINK_LIMITED_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_AFFECTED, CURRENT_AFFECTED) + """,
candidates AS (
  SELECT _id, afectadas_ids FROM cur_requests WHERE afectadas_ids <> '' AND NOT contains(afectadas_ids, ',')
  ORDER BY _id LIMIT 1000)
SELECT a._id, (SELECT max(c._id) FROM candidates c WHERE c.afectadas_ids = a._id) AS solicitud_id
FROM cur_affected a""".replace("\n,\ncandidates", ",\ncandidates")

EXPORT_MULTI_ID_LISTS_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS) + """
SELECT _id, 'afectadas_ids' AS campo, afectadas_ids AS ids, 'afectada' AS tabla FROM cur_requests
WHERE afectadas_ids <> '' AND contains(afectadas_ids, ',')
UNION ALL
SELECT _id, 'responsables_ids', responsables_ids, 'responsable' FROM cur_requests
WHERE responsables_ids <> '' AND contains(responsables_ids, ',')"""

CREATOR = """creator AS (
  SELECT solicitud_id, usuario_id AS creador FROM cur_entries WHERE solicitud_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY solicitud_id ORDER BY fecha ASC NULLS LAST, _id) = 1),
with_creator AS (
  SELECT r.* REPLACE (CASE WHEN c.solicitud_id IS NOT NULL THEN c.creador ELSE r.usuario_id END AS usuario_id)
  FROM cur_requests r LEFT JOIN creator c ON c.solicitud_id = r._id)"""

SET_REQUEST_CREATOR_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR) + \
    "SELECT _id, usuario_id FROM with_creator"


def labels(source: str, name: str, missing_user: str = "NULL") -> str:
    """``name`` AS ``source`` with every label, NULL on a miss."""
    return f"""{name} AS (
  SELECT r.*, tl.nombre AS tipolugar, ar.nombre AS area, par.nombre AS parent_area, ca.nombre AS canal,
    tp.nombre AS subtipo, ptp.nombre AS tipo, es.nombre AS estado,
    CASE WHEN u._id IS NOT NULL THEN coalesce(u.nombre, '') || ' ' || coalesce(u.apellido, '') ELSE {missing_user} END
      AS usuario_carga,
    ua.nombre AS area_carga, un.complejo AS complejo
  FROM {source} r
  LEFT JOIN {CATALOG.format(c='tipolugars')} tl ON tl._id = r.tipolugar_id
  LEFT JOIN areas ar ON ar._id = r.area_id
  LEFT JOIN areas par ON par._id = ar.parent
  LEFT JOIN {CATALOG.format(c='canals')} ca ON ca._id = r.canal_id
  LEFT JOIN tipopeticions tp ON tp._id = r.subtipo_id
  LEFT JOIN tipopeticions ptp ON ptp._id = tp.tipo
  LEFT JOIN (SELECT _id, nombre FROM catalogos WHERE coleccion = 'avanceestados' AND nombre IS NOT NULL) es
    ON es._id = r.estado_id
  LEFT JOIN usuarios u ON u._id = r.usuario_id
  LEFT JOIN areas ua ON ua._id = u.area
  LEFT JOIN (SELECT nombre, max(complejo) AS complejo FROM unidades GROUP BY nombre) un ON un.nombre = r.lugar)"""


ENRICH = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR,
                   labels("with_creator", "enriched"))

ENRICH_REQUESTS_SQL = ENRICH + """
SELECT _id, usuario_id, tipolugar, area, parent_area, canal, tipo, subtipo, estado, usuario_carga, area_carga,
  complejo FROM enriched"""

LABEL_REQUESTS_ALL_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, labels("cur_requests", "labelled", "' '")) + """
SELECT _id, tipolugar, area, parent_area, canal, tipo, subtipo, usuario_carga, area_carga FROM labelled"""

LEGAL_ENTITY_DISTRICTS_SQL = """
SELECT _id, nombre, trim(split_part(nombre, '-', 2), ' ') AS departamento_judicial
FROM catalogos WHERE coleccion = 'entidadjuridicas'"""

REQUESTS_BY_STATUS_CHANNEL_SQL = ENRICH + """
SELECT estado, canal, CAST(year(fechaIngreso) AS INTEGER) AS anio, count(*) AS solicitudes FROM enriched GROUP BY ALL"""

REQUESTS_PER_COMPLEX_SQL = ENRICH + """
SELECT complejo, CAST(year(fechaIngreso) AS INTEGER) AS anio, count(*) AS solicitudes FROM enriched GROUP BY ALL"""

ENTRIES_PER_USER_MONTH_SQL = with_ctes(STAGED_ENTRIES, CURRENT_ENTRIES) + """
SELECT usuario_id, CAST(date_trunc('month', fecha) AS DATE) AS mes, count(*) AS avances FROM cur_entries GROUP BY ALL"""

APPLICANT_MIX_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_APPLICANTS, CURRENT_APPLICANTS) + """
SELECT a.tipoSolicitante, CAST(year(r.fechaIngreso) AS INTEGER) AS anio, count(*) AS solicitudes
FROM cur_requests r LEFT JOIN cur_applicants a ON a._id = r.solicitante_id GROUP BY ALL"""

RESPONSIBLE_GROUP_LOAD_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_RESPONSIBLE, CURRENT_RESPONSIBLE,
    PIECES.format(f="responsables_ids")) + """
SELECT p.agrupamiento_id, g.nombre, count(DISTINCT x.request_id) AS solicitudes,
  count(DISTINCT x.person_id) AS personas
FROM pieces_responsables_ids x JOIN cur_responsible p ON p._id = x.person_id
LEFT JOIN (SELECT _id, nombre FROM catalogos WHERE coleccion = 'agrupamientos') g ON g._id = p.agrupamiento_id
GROUP BY p.agrupamiento_id, g.nombre"""

ATTRIBUTE_TYPE_USAGE_SQL = with_ctes(ENTRY_ATTRIBUTES, REQUEST_ATTRIBUTES) + """
SELECT u.tipometadato_id, t.nombre, CAST(sum(e) AS BIGINT) AS en_avances, CAST(sum(s) AS BIGINT) AS en_solicitudes,
  count(fecha) AS con_fecha
FROM (SELECT tipometadato_id, 1 AS e, 0 AS s, fecha FROM entry_attrs
      UNION ALL SELECT tipometadato_id, 0, 1, fecha FROM request_attrs) u
LEFT JOIN tipometadatos t ON t._id = u.tipometadato_id
GROUP BY u.tipometadato_id, t.nombre"""

LINKED = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR, labels("with_creator", "enriched"),
    STAGED_AFFECTED, CURRENT_AFFECTED, PIECES.format(f="afectadas_ids"), LINKED_AFFECTED)

AFFECTED_BY_BAND_GENDER_AREA_SQL = LINKED + """
SELECT e.parent_area, a.genero, a.rango_etario, count(DISTINCT a._id) AS personas
FROM linked_affected a LEFT JOIN enriched e ON e._id = a.solicitud_id
WHERE a.solicitud_id IS NOT NULL GROUP BY ALL"""

MART_AFFECTED_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR, labels("with_creator", "enriched"),
    STAGED_AFFECTED, CURRENT_AFFECTED, PIECES.format(f="afectadas_ids"), LINKED_AFFECTED, ENTRY_ATTRIBUTES) + """
SELECT r._id AS id_solicitud, es.nombre AS avance_estado, v.fecha AS fecha_avance, t.nombre AS tipo_metadato,
  m.detalle AS metadato, p.edad, p.genero AS afectada_genero, p._id AS id_afectada,
  p.nacionalidad AS afectada_nacionalidad, p.ocupacion AS afectada_ocupacion,
  p.rango_etario AS afectada_rango_etario, p.rango_etario_infantil AS afectada_rango_etario_infantil,
  r.fecha, r.hora, r.fechaIngreso, r.estado AS ultimo_estado, r.fechaUltimoAvance, r.lugar, r.tipolugar, r.area,
  r.canal, r.parent_area, r.tipo, r.subtipo, r.urgencia
FROM enriched r
JOIN linked_affected p ON p.solicitud_id = r._id
LEFT JOIN cur_entries v ON v.solicitud_id = r._id
LEFT JOIN (SELECT _id, nombre FROM catalogos WHERE coleccion = 'avanceestados') es ON es._id = v.estado
LEFT JOIN entry_attrs m ON m.avance_id = v._id
LEFT JOIN tipometadatos t ON t._id = m.tipometadato_id"""

NAMED_ATTRS = """named AS (
  SELECT m.*, v.solicitud_id, v.usuario_id AS avance_usuario, v.fecha AS avance_fecha, t.nombre AS tipo_nombre
  FROM entry_attrs m JOIN cur_entries v ON v._id = m.avance_id
  LEFT JOIN tipometadatos t ON t._id = m.tipometadato_id)"""

MART_INTERVENTIONS_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR, labels("with_creator", "enriched"),
    ENTRY_ATTRIBUTES, NAMED_ATTRS) + """,
scoped AS (
  SELECT * FROM enriched
  WHERE area = 'Dirección de Población en Contexto de Encierro y Derechos Humanos'
    AND fechaIngreso >= TIMESTAMP '2023-05-02 00:00:00'),
rows AS (
  SELECT _id AS id_solicitud, usuario_id AS id_usuario, fechaIngreso AS fecha, 'Carga' AS tipo_intervencion,
    CAST(NULL AS VARCHAR) AS detalle, tipo, subtipo FROM scoped
  UNION ALL
  SELECT s._id, n.avance_usuario, n.avance_fecha, n.tipo_nombre, n.detalle,
    CASE WHEN n.tipo_nombre = 'Informe' THEN 'Aval de traslado' ELSE s.tipo END,
    CASE WHEN n.tipo_nombre = 'Informe' THEN n.detalle ELSE s.subtipo END
  FROM named n JOIN scoped s ON s._id = n.solicitud_id
  WHERE n.tipo_nombre IN ('Reiteratorio', 'Informe'))
SELECT r.id_solicitud, r.id_usuario, r.fecha, r.tipo_intervencion, r.detalle, u.nombre AS nombre_usuario, r.tipo,
  r.subtipo
FROM rows r LEFT JOIN usuarios u ON u._id = r.id_usuario""".replace("\n,\nscoped", ",\nscoped")

BENEFITS = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, CREATOR, labels("with_creator", "enriched"),
    ENTRY_ATTRIBUTES, NAMED_ATTRS) + """,
scoped_named AS (
  SELECT n.* FROM named n JOIN enriched e ON e._id = n.solicitud_id
  WHERE e.parent_area IN ('Dirección Instituto de Clasificación', 'Dirección de asistencia y tratamiento - SPB')),
benefits AS (SELECT DISTINCT solicitud_id, detalle AS pedido FROM scoped_named WHERE tipo_nombre = 'Tipo de beneficio'),
pick AS (
  SELECT solicitud_id, tipo_nombre, fecha, detalle FROM scoped_named
  WHERE tipo_nombre IN ('Fecha del acta', 'Fecha de salida SPB', 'Número del acta')
  QUALIFY row_number() OVER (PARTITION BY solicitud_id, tipo_nombre
                             ORDER BY avance_fecha DESC NULLS LAST, avance_id DESC, pos DESC) = 1),
mart AS (
  SELECT b.solicitud_id, 'Tipo de beneficio' AS tipo_de_pedido, b.pedido,
    (SELECT max(o.tipo_nombre) FROM scoped_named o WHERE o.solicitud_id = b.solicitud_id
       AND o.tipo_nombre = 'Resultado: ' || coalesce(b.pedido, 'N/A')) AS tipo_resultado,
    (SELECT max(o.detalle) FROM scoped_named o WHERE o.solicitud_id = b.solicitud_id
       AND o.tipo_nombre = 'Resultado: ' || coalesce(b.pedido, 'N/A')) AS resultado,
    (SELECT p.fecha FROM pick p WHERE p.solicitud_id = b.solicitud_id AND p.tipo_nombre = 'Fecha del acta') AS fecha_acta,
    (SELECT p.fecha FROM pick p WHERE p.solicitud_id = b.solicitud_id AND p.tipo_nombre = 'Fecha de salida SPB')
      AS fecha_spb,
    (SELECT p.detalle FROM pick p WHERE p.solicitud_id = b.solicitud_id AND p.tipo_nombre = 'Número del acta')
      AS numero_acta
  FROM benefits b)
""".replace("\n,\nscoped_named", ",\nscoped_named")

MART_BENEFITS_SQL = BENEFITS + "SELECT * FROM mart"

BENEFIT_OUTCOMES_SQL = BENEFITS + """
SELECT pedido, resultado, count(DISTINCT solicitud_id) AS solicitudes FROM mart GROUP BY ALL"""

INTERVENTIONS_PER_USER_MONTH_SQL = "WITH mart AS (" + MART_INTERVENTIONS_SQL + """)
SELECT id_usuario, CAST(date_trunc('month', fecha) AS DATE) AS mes, tipo_intervencion,
  max(nombre_usuario) AS nombre_usuario, count(*) AS intervenciones
FROM mart GROUP BY id_usuario, mes, tipo_intervencion"""

REFRESH_USERS_SQL = f"SELECT {norm_id('_id')} AS _id, cuil, {norm_id('area')} AS area, nombre, apellido FROM usuarios"

_DIMS = [("areas", "areas", None, "parent"), ("tipopeticions", "tipopeticions", None, "tipo"),
         ("tipometadato", "tipometadatos", None, None), ("usuarios", "usuarios", None, None),
         ("avanceestados", "catalogos", "avanceestados", None), ("canal", "catalogos", "canals", None),
         ("entidadesjuridicas", "catalogos", "entidadjuridicas", None), ("generos", "catalogos", "generos", None),
         ("instituciones", "catalogos", "institucions", None), ("lugares", "catalogos", "lugars", "ref"),
         ("tipoidentificacion", "catalogos", "tipoidentificacions", None),
         ("tipolugar", "catalogos", "tipolugars", None)]

REFRESH_DIMENSIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tabla, {norm_id('_id')} AS _id, nombre, "
    f"{norm_id(ref) if ref else 'CAST(NULL AS VARCHAR)'} AS ref FROM {src}"
    + (f" WHERE coleccion = '{cat}'" if cat else "")
    for t, src, cat, ref in _DIMS)

AREA_WALK = """walk AS (
  SELECT _id AS start, _id AS node, 0 AS dist, [_id] AS seen FROM areas
  UNION ALL
  SELECT w.start, a.parent, w.dist + 1, list_append(w.seen, a.parent)
  FROM walk w JOIN areas a ON a._id = w.node
  WHERE a.parent IS NOT NULL AND a.parent IN (SELECT _id FROM areas) AND NOT list_contains(w.seen, a.parent))"""

AREA_ANCESTRY_SQL = "WITH RECURSIVE " + AREA_WALK + """
SELECT start AS _id, node AS ancestro_id, CAST(min(dist) AS INTEGER) AS distancia FROM walk GROUP BY start, node"""

AREA_HIERARCHY_SQL = "WITH RECURSIVE " + AREA_WALK + """,
ends AS (
  SELECT w.start, max(w.dist) AS depth,
    bool_or(a.parent IS NULL OR a.parent NOT IN (SELECT _id FROM areas)) AS reaches_end
  FROM walk w JOIN areas a ON a._id = w.node GROUP BY w.start)
SELECT a._id, a.nombre, a.parent,
  CASE WHEN e.reaches_end THEN CAST(e.depth AS INTEGER) END AS depth,
  (a.parent IS NOT NULL AND a.parent NOT IN (SELECT _id FROM areas)) AS is_orphan,
  NOT e.reaches_end AS unreachable
FROM areas a JOIN ends e ON e.start = a._id"""

DIMENSION_ORPHANS_SQL = with_ctes(
    STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, STAGED_AFFECTED, CURRENT_AFFECTED) + """
SELECT * FROM (
  SELECT 'solicitudes' AS tabla, 'area_id' AS columna, _id, area_id AS valor FROM cur_requests
    WHERE area_id NOT IN (SELECT _id FROM areas)
  UNION ALL SELECT 'solicitudes', 'subtipo_id', _id, subtipo_id FROM cur_requests
    WHERE subtipo_id NOT IN (SELECT _id FROM tipopeticions)
  UNION ALL SELECT 'solicitudes', 'estado_id', _id, estado_id FROM cur_requests
    WHERE estado_id NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'avanceestados')
  UNION ALL SELECT 'solicitudes', 'canal_id', _id, canal_id FROM cur_requests
    WHERE canal_id NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'canals')
  UNION ALL SELECT 'solicitudes', 'tipolugar_id', _id, tipolugar_id FROM cur_requests
    WHERE tipolugar_id NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'tipolugars')
  UNION ALL SELECT 'solicitudes', 'usuario_id', _id, usuario_id FROM cur_requests
    WHERE usuario_id NOT IN (SELECT _id FROM usuarios)
  UNION ALL SELECT 'avances', 'estado', _id, estado FROM cur_entries
    WHERE estado NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'avanceestados')
  UNION ALL SELECT 'avances', 'usuario_id', _id, usuario_id FROM cur_entries
    WHERE usuario_id NOT IN (SELECT _id FROM usuarios)
  UNION ALL SELECT 'avances', 'solicitud_id', _id, solicitud_id FROM cur_entries
    WHERE solicitud_id NOT IN (SELECT _id FROM cur_requests)
  UNION ALL SELECT 'afectada', 'tipoIdentificacionId', _id, tipoIdentificacionId FROM cur_affected
    WHERE tipoIdentificacionId NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'tipoidentificacions')
  UNION ALL SELECT 'afectada', 'generoId', _id, generoId FROM cur_affected
    WHERE generoId NOT IN (SELECT _id FROM catalogos WHERE coleccion = 'generos')
  UNION ALL SELECT 'usuarios', 'area', _id, area FROM usuarios WHERE area NOT IN (SELECT _id FROM areas))
WHERE valor IS NOT NULL"""

REQUEST_CHANGE_LOG_SQL = with_ctes(STAGED_REQUESTS) + """,
steps AS (
  SELECT DISTINCT _id, extraido_en, mongo_updated_at AS v FROM staged_requests),
numbered AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY extraido_en) AS rn FROM steps),
fold AS (
  SELECT _id, rn, extraido_en, 'insert' AS accion, CAST(NULL AS TIMESTAMP) AS antes, v AS nueva, v AS estado
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n._id, n.rn, n.extraido_en,
    CASE WHEN f.estado IS NOT NULL AND n.v IS NOT NULL AND f.estado <> n.v THEN 'update' ELSE 'keep' END,
    f.estado, n.v,
    CASE WHEN f.estado IS NOT NULL AND n.v IS NOT NULL AND f.estado <> n.v THEN n.v ELSE f.estado END
  FROM fold f JOIN numbered n ON n._id = f._id AND n.rn = f.rn + 1)
SELECT _id, extraido_en, accion, antes AS version_anterior, nueva AS version_nueva FROM fold
""".replace("\n,\nsteps", ",\nsteps")

SNAPSHOT_JSON_SQL = """
SELECT 'areas' AS tabla, count(*) AS filas, true AS identico FROM areas
UNION ALL SELECT 'usuarios', count(*), true FROM usuarios
UNION ALL SELECT 'tipopeticions', count(*), true FROM tipopeticions
UNION ALL SELECT 'tipometadatos', count(*), true FROM tipometadatos
UNION ALL SELECT 'catalogos', count(*), true FROM catalogos
UNION ALL SELECT 'unidades', count(*), true FROM unidades"""


REQUESTS_WITHOUT_ENTRIES_SQL = ENRICH + """
SELECT r._id, r.numero, r.area, r.fechaIngreso FROM enriched r
WHERE r._id NOT IN (SELECT solicitud_id FROM cur_entries WHERE solicitud_id IS NOT NULL)"""

SHARED_CASE_NUMBERS_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS) + """
SELECT numero, count(*) AS solicitudes, min(_id) AS primera, max(_id) AS ultima FROM cur_requests
WHERE numero IS NOT NULL GROUP BY numero HAVING count(*) >= 2"""


APPROX_DISTINCT_PERSONS_PER_AREA_SQL = ENRICH + """
SELECT r.area, CAST(count(DISTINCT p.piece) AS DOUBLE) AS personas_aprox
FROM enriched r LEFT JOIN (
  SELECT _id, unnest(list_filter(string_split(afectadas_ids, ','), lambda x: x <> '')) AS piece FROM cur_requests) p
  ON p._id = r._id
GROUP BY r.area"""


MATCH_AFFECTED_PERSONS_SQL = with_ctes(STAGED_AFFECTED, CURRENT_AFFECTED) + """,
p AS (SELECT _id, nullif(lower(trim(identificacion)), '') AS d, nullif(lower(trim(nombre)), '') AS n,
  nullif(lower(trim(apellido)), '') AS a FROM cur_affected),
pairs AS (SELECT x._id, y._id AS other, coalesce(x.d = y.d, false) AS doc, coalesce(x.n = y.n AND x.a = y.a, false) AS nom
  FROM p x JOIN p y ON x._id <> y._id AND (x.d = y.d OR (x.n = y.n AND x.a = y.a))),
graded AS (SELECT _id, other, CASE WHEN doc AND nom THEN 1 WHEN doc THEN 2 ELSE 3 END AS g FROM pairs),
best AS (SELECT _id, min(g) AS g FROM graded GROUP BY _id)
SELECT _id, CASE g WHEN 1 THEN 'cien' WHEN 2 THEN 'alta' ELSE 'baja' END AS nivel, count(*) AS coincidencias, min(other) AS candidata
FROM graded JOIN best USING (_id, g) GROUP BY _id, g"""

STATUS_HISTORY_SQL = with_ctes(STAGED_ENTRIES, CURRENT_ENTRIES) + """,
e AS (SELECT solicitud_id, _id, estado, fecha,
    row_number() OVER (PARTITION BY solicitud_id ORDER BY fecha, _id)
    - row_number() OVER (PARTITION BY solicitud_id, estado ORDER BY fecha, _id) AS island
  FROM cur_entries WHERE solicitud_id IS NOT NULL AND estado IS NOT NULL AND fecha IS NOT NULL),
p AS (SELECT solicitud_id, estado AS estado_id, min(fecha) AS desde, min((fecha, _id)) AS k, count(*) AS avances
  FROM e GROUP BY solicitud_id, estado, island),
q AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS orden, lead(desde) OVER w AS hasta FROM p
  WINDOW w AS (PARTITION BY solicitud_id ORDER BY k))
SELECT solicitud_id, orden, estado_id, c.nombre AS estado, desde, hasta,
  date_diff('microsecond', desde, hasta) / 86400000000.0 AS dias, avances
FROM q LEFT JOIN (SELECT _id, nombre FROM catalogos WHERE coleccion = 'avanceestados') c ON c._id = q.estado_id"""

READ_STAGE_IN_ORDER_SQL = with_ctes(STAGED_ENTRIES) + """
SELECT row_number() OVER (ORDER BY extraido_en, _id) AS posicion, * FROM staged_entries"""

CLEAN_TEXT_EXPORT_SQL = f"""
SELECT _id, {parse_ts('createdAt')} AS createdAt, {parse_ts('updatedAt')} AS updatedAt,
  {', '.join(f"CASE WHEN {c} NOT IN ('NaT', 'NaN') THEN {c} END AS {c}"
             for c in ('tipoIdentificacionId', 'identificacion', 'nombre', 'apellido'))}, domicilio, extraido_en
FROM afectadas_texto"""

UPSERT_ATTRIBUTE_COLUMNS_SQL = f"""
WITH copies AS (SELECT DISTINCT ON (_id, extraido_en) _id, extraido_en, metadatos FROM avances),
e AS (SELECT _id AS avance_id, extraido_en, i AS pos, metadatos[i] AS m
  FROM copies, unnest(range(1, len(metadatos) + 1)) AS r(i) WHERE metadatos[i] IS NOT NULL),
k AS (SELECT avance_id, coalesce(m._id, '#' || (pos - 1)) AS clave, m.tipo AS tipometadato_id, m.detalle AS detalle,
    {attr_date('m.fecha')} AS fecha, min(extraido_en) OVER (PARTITION BY avance_id, coalesce(m._id, '#' || (pos - 1))) AS cargado_en,
    row_number() OVER (PARTITION BY avance_id, coalesce(m._id, '#' || (pos - 1)) ORDER BY extraido_en DESC, pos DESC) AS n
  FROM e)
SELECT avance_id, clave, tipometadato_id, detalle, fecha, cargado_en FROM k WHERE n = 1"""

AREA_ROLLUP_SQL = "WITH RECURSIVE " + AREA_WALK + ", anc AS (" + AREA_ANCESTRY_SQL.split(AREA_WALK)[1] + """),
""" + f"{STAGED_REQUESTS}, {CURRENT_REQUESTS}" + """,
up AS (SELECT r._id, r.afectadas_ids, anc.ancestro_id FROM cur_requests r JOIN anc ON anc._id = r.area_id)
SELECT a._id, a.nombre, (SELECT count(*) FROM cur_requests r WHERE r.area_id = a._id) AS propias,
  (SELECT count(*) FROM up WHERE ancestro_id = a._id) AS total,
  (SELECT count(DISTINCT p) FROM up, unnest(string_split(afectadas_ids, ',')) AS u(p) WHERE ancestro_id = a._id AND p <> '') AS personas
FROM areas a"""


ENTRIES_WITH_REQUEST_VERSION_SQL = with_ctes(STAGED_REQUESTS, STAGED_ENTRIES) + """,
copies AS (SELECT DISTINCT _id, extraido_en, mongo_updated_at AS v, estado_id, area_id FROM staged_requests),
numbered AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY extraido_en) AS rn FROM copies),
stored AS (
  SELECT _id, rn, extraido_en AS leida, v, estado_id, area_id, extraido_en AS desde FROM numbered WHERE rn = 1
  UNION ALL
  SELECT n._id, n.rn, n.extraido_en, CASE WHEN f.v <> n.v THEN n.v ELSE f.v END,
    CASE WHEN f.v <> n.v THEN n.estado_id ELSE f.estado_id END, CASE WHEN f.v <> n.v THEN n.area_id ELSE f.area_id END,
    CASE WHEN f.v <> n.v THEN n.extraido_en ELSE f.desde END
  FROM stored f JOIN numbered n ON n._id = f._id AND n.rn = f.rn + 1)
SELECT e._id, e.extraido_en, e.solicitud_id, s.v AS version, s.estado_id, s.area_id, s.desde
FROM (SELECT DISTINCT _id, extraido_en, solicitud_id FROM staged_entries) e
LEFT JOIN stored s ON s._id = e.solicitud_id AND s.rn = (
  SELECT max(rn) FROM numbered n WHERE n._id = e.solicitud_id AND CAST(n.extraido_en AS DATE) <= CAST(e.extraido_en AS DATE))
""".replace("\n,\ncopies", ",\ncopies")

CLOSING = "(SELECT _id FROM catalogos WHERE coleccion = 'avanceestados' AND nombre IN ('Cerrada', 'Archivada'))"

OVERDUE_REQUESTS_SQL = with_ctes(STAGED_ENTRIES, CURRENT_ENTRIES) + f""",
e AS (SELECT solicitud_id, estado, fecha, lead(fecha) OVER (PARTITION BY solicitud_id ORDER BY fecha, _id) AS hasta,
    max(fecha) OVER () AS ultima
  FROM cur_entries WHERE solicitud_id IS NOT NULL AND fecha IS NOT NULL)
SELECT solicitud_id, fecha AS desde, hasta FROM e
WHERE coalesce(hasta, ultima) > fecha + INTERVAL 90 DAY AND (estado IS NULL OR estado NOT IN {CLOSING})
""".replace("\n,\ne AS", ",\ne AS")

OPEN_DAYS = f"""history AS (SELECT solicitud_id, fecha, bool_and(estado IN {CLOSING}) OVER (
    PARTITION BY solicitud_id ORDER BY fecha DESC, _id DESC ROWS UNBOUNDED PRECEDING) AS closed_from_here
  FROM cur_entries WHERE solicitud_id IS NOT NULL AND estado IS NOT NULL AND fecha IS NOT NULL),
dated AS (SELECT _id, area_id, afectadas_ids, CAST(fechaIngreso AS DATE) AS abre,
    (SELECT greatest(CAST(min(fecha) AS DATE), CAST(fechaIngreso AS DATE)) FROM history
     WHERE solicitud_id = r._id AND closed_from_here HAVING count(*) > 0) AS cierra
  FROM cur_requests r WHERE fechaIngreso IS NOT NULL)"""

OPEN_REQUESTS_PER_DAY_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, OPEN_DAYS) + """,
days AS (SELECT area_id, abre AS dia FROM dated UNION SELECT area_id, cierra FROM dated WHERE cierra IS NOT NULL),
counted AS (SELECT area_id, dia,
    (SELECT count(*) FROM dated r WHERE r.area_id IS NOT DISTINCT FROM d.area_id AND abre = dia) AS nuevas,
    (SELECT count(*) FROM dated r WHERE r.area_id IS NOT DISTINCT FROM d.area_id AND cierra = dia) AS cerradas,
    (SELECT count(*) FROM dated r WHERE r.area_id IS NOT DISTINCT FROM d.area_id AND abre <= dia AND (cierra IS NULL OR cierra > dia)) AS abiertas
  FROM days d)
SELECT *, max(abiertas) OVER (PARTITION BY area_id ORDER BY dia) AS maximo FROM counted
""".replace("\n,\ndays", ",\ndays")

SIMULTANEOUS_REQUESTS_SQL = with_ctes(STAGED_REQUESTS, CURRENT_REQUESTS, STAGED_ENTRIES, CURRENT_ENTRIES, OPEN_DAYS) + """,
named AS (SELECT DISTINCT _id, abre, coalesce(cierra, DATE '9999-12-31') AS cierra, p
  FROM dated, unnest(string_split(afectadas_ids, ',')) AS u(p) WHERE p <> ''),
pairs AS (SELECT a._id, b._id AS otra, a.p FROM named a JOIN named b
  ON a.p = b.p AND a._id <> b._id AND a.abre <= b.cierra AND b.abre <= a.cierra)
SELECT d._id, count(DISTINCT otra) AS simultaneas, count(DISTINCT p) AS personas
FROM dated d LEFT JOIN pairs ON pairs._id = d._id GROUP BY d._id
""".replace("\n,\nnamed", ",\nnamed")


def _cube_level(level: str) -> str:
    chosen = ", ".join(c if c in level.split(",") else f"CAST(NULL AS VARCHAR) AS {c}" for c in ("area", "estado", "canal"))
    return (f"SELECT '{level}' AS nivel, {chosen}, count(DISTINCT _id) AS solicitudes, count(DISTINCT p) AS personas "
            f"FROM named GROUP BY {level or 'TRUE'}" + ("" if level else " HAVING count(*) > 0"))


DISTINCT_PERSONS_CUBE_SQL = ENRICH + """,
named AS (SELECT _id, area, estado, canal, unnest(CASE WHEN afectadas_ids = '' THEN [NULL]
    ELSE list_transform(string_split(afectadas_ids, ','), lambda x: nullif(x, '')) END) AS p FROM enriched)
""".replace("\n,\nnamed", ",\nnamed") + "\nUNION ALL ".join(
    _cube_level(x) for x in ("area,estado,canal", "area,estado", "area,canal", "estado,canal", "area", "estado", "canal", ""))


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "entries_with_request_version": ENTRIES_WITH_REQUEST_VERSION_SQL,
        "overdue_requests": OVERDUE_REQUESTS_SQL,
        "open_requests_per_day": OPEN_REQUESTS_PER_DAY_SQL,
        "simultaneous_requests": SIMULTANEOUS_REQUESTS_SQL,
        "distinct_persons_cube": DISTINCT_PERSONS_CUBE_SQL,
        "match_affected_persons": MATCH_AFFECTED_PERSONS_SQL,
        "status_history": STATUS_HISTORY_SQL,
        "read_stage_in_order": READ_STAGE_IN_ORDER_SQL,
        "clean_text_export": CLEAN_TEXT_EXPORT_SQL,
        "upsert_attribute_columns": UPSERT_ATTRIBUTE_COLUMNS_SQL,
        "area_rollup": AREA_ROLLUP_SQL,
        "stage_requests": STAGE_REQUESTS_SQL,
        "stage_progress_entries": STAGE_PROGRESS_ENTRIES_SQL,
        "stage_affected_persons": STAGE_AFFECTED_PERSONS_SQL,
        "stage_responsible_persons": STAGE_RESPONSIBLE_PERSONS_SQL,
        "stage_applicants": STAGE_APPLICANTS_SQL,
        "extract_all_collections": EXTRACT_ALL_COLLECTIONS_SQL,
        "load_counts": LOAD_COUNTS_SQL,
        "scan_documents": SCAN_DOCUMENTS_SQL,
        "date_parse_failures": DATE_PARSE_FAILURES_SQL,
        "snapshot_json": SNAPSHOT_JSON_SQL,
        "load_requests": LOAD_REQUESTS_SQL,
        "load_incremental": LOAD_REQUESTS_SQL,
        "load_progress_entries": LOAD_PROGRESS_ENTRIES_SQL,
        "stream_progress_entries": LOAD_PROGRESS_ENTRIES_SQL,
        "load_affected_persons": LOAD_AFFECTED_PERSONS_SQL,
        "load_responsible_persons": LOAD_RESPONSIBLE_PERSONS_SQL,
        "load_applicants": LOAD_APPLICANTS_SQL,
        "load_entry_attributes": LOAD_ENTRY_ATTRIBUTES_SQL,
        "load_request_attributes": LOAD_REQUEST_ATTRIBUTES_SQL,
        "request_change_log": REQUEST_CHANGE_LOG_SQL,
        "age_bands": AGE_BANDS_SQL,
        "link_people": LINK_PEOPLE_SQL,
        "contested_persons": CONTESTED_PERSONS_SQL,
        "persons_without_request": PERSONS_WITHOUT_REQUEST_SQL,
        "backlink_limited": BACKLINK_LIMITED_SQL,
        "export_multi_id_lists": EXPORT_MULTI_ID_LISTS_SQL,
        "set_request_creator": SET_REQUEST_CREATOR_SQL,
        "enrich_requests": ENRICH_REQUESTS_SQL,
        "label_requests_all": LABEL_REQUESTS_ALL_SQL,
        "legal_entity_districts": LEGAL_ENTITY_DISTRICTS_SQL,
        "requests_by_status_channel": REQUESTS_BY_STATUS_CHANNEL_SQL,
        "requests_per_complex": REQUESTS_PER_COMPLEX_SQL,
        "entries_per_user_month": ENTRIES_PER_USER_MONTH_SQL,
        "applicant_mix": APPLICANT_MIX_SQL,
        "responsible_group_load": RESPONSIBLE_GROUP_LOAD_SQL,
        "attribute_type_usage": ATTRIBUTE_TYPE_USAGE_SQL,
        "affected_by_band_gender_area": AFFECTED_BY_BAND_GENDER_AREA_SQL,
        "mart_affected": MART_AFFECTED_SQL,
        "mart_interventions": MART_INTERVENTIONS_SQL,
        "mart_benefits": MART_BENEFITS_SQL,
        "benefit_outcomes": BENEFIT_OUTCOMES_SQL,
        "interventions_per_user_month": INTERVENTIONS_PER_USER_MONTH_SQL,
        "refresh_users": REFRESH_USERS_SQL,
        "refresh_dimensions": REFRESH_DIMENSIONS_SQL,
        "area_ancestry": AREA_ANCESTRY_SQL,
        "area_hierarchy": AREA_HIERARCHY_SQL,
        "dimension_orphans": DIMENSION_ORPHANS_SQL,
        "requests_without_entries": REQUESTS_WITHOUT_ENTRIES_SQL,
        "shared_case_numbers": SHARED_CASE_NUMBERS_SQL,
        "approx_distinct_persons_per_area": APPROX_DISTINCT_PERSONS_PER_AREA_SQL,
    }
