"""A SOAP 1.1 transport for ``LiveProvider``."""

from dataclasses import dataclass
from urllib import request
from xml.sax.saxutils import escape, quoteattr

from gaugeflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ENVELOPE_TEMPLATE = (
    '<?xml version="1.0" encoding="utf-8"?>'
    '<soap:Envelope xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/">'
    "<soap:Body><{method} xmlns={namespace}>{fields}</{method}></soap:Body></soap:Envelope>"
)


@dataclass(frozen=True)
class SoapClient:
    """Posts SOAP requests to ``url``; ``namespace`` is the target namespace in the service's WSDL."""

    url: str
    namespace: str
    timeout_seconds: float = 120.0

    def __call__(self, method: str, parameters: dict[str, str]) -> str:
        fields = "".join(
            f"<{name}>{escape(value)}</{name}>" for name, value in parameters.items()
        )
        body = _ENVELOPE_TEMPLATE.format(
            method=method, namespace=quoteattr(self.namespace), fields=fields
        )
        headers = {
            "Content-Type": "text/xml; charset=utf-8",
            "SOAPAction": f'"{self.namespace.rstrip("/")}/{method}"',
        }
        http_request = request.Request(self.url, body.encode(), headers)
        with request.urlopen(http_request, timeout=self.timeout_seconds) as response:
            return response.read().decode()
