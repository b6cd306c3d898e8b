"""Models trained on alarms to estimate what the risk rule hard-codes and to support response planning."""
