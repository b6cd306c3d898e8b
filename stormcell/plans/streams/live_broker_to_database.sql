WITH {{alarms}}
{{served_rollup}}
