"""Port lists."""

# Service ports whose abuse marks remote code execution attempts: file
# transfer, remote shells, mail, name and time services, directory, SMB,
# databases, remote desktops, container and search APIs.
SERVICE_PORTS = (
    21, 22, 23, 25, 53, 67, 68, 69, 80, 110, 123, 137, 138, 139, 143, 161, 162,
    389, 443, 445, 512, 513, 514, 1433, 1434, 1521, 2049, 2375, 3306, 3389,
    5432, 5900, 5901, 5902, 6379, 6443, 9200, 27017,
)

WEB_PORTS = (80, 443)
SSH_PORT = 22
WELL_KNOWN_LIMIT = 1024
