"""End-to-end plans: reports and analyses composed from the operators."""
