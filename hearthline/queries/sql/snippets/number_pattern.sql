'^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$'
