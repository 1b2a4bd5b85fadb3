"""Small helpers for tests that build inbox folders and raw zones by hand."""

from pathlib import Path


def write_csv(path, header, rows, bom=False, crlf=False):
    """Write a CSV file the way an export arrives (doubled quotes, empty = null)."""
    def cell(v):
        if v is None:
            return ""
        if any(ch in v for ch in ',"\n') or v == "":
            return '"' + v.replace('"', '""') + '"'
        return v
    end = "\r\n" if crlf else "\n"
    text = end.join([",".join(header)] + [",".join(cell(v) for v in r) for r in rows]) + end
    p = Path(path)
    p.parent.mkdir(parents=True, exist_ok=True)
    p.write_bytes((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))
    return str(p)


CLIENT_HEADER = ["tipo_identificacion", "identificacion", "nombre", "ciudad"]
TX_HEADER = ["tipo_transaccion", "nombre_entidad", "cantidad_comprada", "precio", "tipo_energia"]
