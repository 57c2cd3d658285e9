"""DataFrame-to-DataFrame operators over usage and reseller rows."""
