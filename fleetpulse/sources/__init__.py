"""Sources and sinks: order tables, the order topic, and the monitor's output."""
